-- uses: flow_rows
SELECT security_id, trade_date, COLUMNS('_(small|medium|x?large)$') FROM flow_rows
