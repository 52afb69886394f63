-- The last delivery of each share count.
-- uses: share_rows
SELECT DISTINCT ON (security_id, trade_date) * FROM share_rows ORDER BY src_seq DESC
