-- The last delivery of each day's money flow.
-- uses: flow_rows
SELECT DISTINCT ON (security_id, trade_date) * FROM flow_rows ORDER BY src_seq DESC
