-- Each security's latest quoted day among the rows that the first run sees.
-- uses: quote_rows
SELECT security_id, max(trade_date) AS mark_date
FROM quote_rows WHERE landed_on <= DATE '2024-03-18' GROUP BY security_id
