-- Every calendar row that a load accepts.
SELECT exchange AS exchange_id, feed_date(cal_date) AS trade_date, landed_on
FROM trade_cal
WHERE exchange IN ('SSE', 'SZSE') AND is_open = '1' AND trade_date >= DATE '1990-01-01'
