-- uses: joined_feeds, flow_rows
SELECT j.*, COLUMNS('_(small|medium|x?large)$')
FROM joined_feeds j LEFT JOIN flow_rows USING (security_id, trade_date)
