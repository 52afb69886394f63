-- The last delivery of each quote.
-- uses: quote_rows
SELECT DISTINCT ON (security_id, trade_date) * FROM quote_rows ORDER BY src_seq DESC
