-- uses: quote_rows
SELECT security_id, max(trade_date) AS mark_date FROM quote_rows GROUP BY security_id
