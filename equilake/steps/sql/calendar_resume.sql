-- uses: open_days
SELECT e.exchange_id, coalesce(max(trade_date) + 1, DATE '1990-01-01') AS resume_from
FROM (VALUES ('SSE'), ('SZSE')) AS e(exchange_id)
LEFT JOIN open_days d ON d.exchange_id = e.exchange_id AND landed_on <= DATE '2024-03-18'
GROUP BY e.exchange_id
