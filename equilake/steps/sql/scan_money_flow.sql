-- uses: flow_rows
SELECT src_seq, security_id, trade_date, COLUMNS('_vol$'), landed_on
FROM flow_rows
