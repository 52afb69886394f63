-- uses: quote_rows
SELECT security_id, max(trade_date) AS mark_date,
       mark_date - 1 AS day_before, mark_date + 1 AS day_after
FROM quote_rows GROUP BY security_id
