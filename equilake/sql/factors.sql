-- The last delivery of each adjustment factor.
-- uses: factor_rows
SELECT DISTINCT ON (security_id, trade_date) * FROM factor_rows ORDER BY src_seq DESC
