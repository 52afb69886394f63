-- Usable adjustment-factor rows, repeats included.
SELECT replace(ts_code, '.', '-') AS security_id, * REPLACE (feed_date(d.trade_date) AS trade_date)
FROM adj_factor d WHERE ts_code IS NOT NULL AND feed_date(d.trade_date) IS NOT NULL
