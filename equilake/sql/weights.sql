-- The last delivery of each member's weight.
-- uses: weight_rows
SELECT DISTINCT ON (index_id, security_id, trade_date) * FROM weight_rows ORDER BY src_seq DESC
