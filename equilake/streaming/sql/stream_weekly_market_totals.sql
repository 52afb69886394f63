-- uses: quotes
SELECT trade_date - (isodow(trade_date) - 1)::INT AS week_start,
       string_split(security_id, '-')[-1] AS suffix,
       count(*) AS quote_count, count(DISTINCT security_id) AS security_count,
       sum(vol * 100) FILTER (isfinite(vol)) AS volume,
       sum(amount * 1000) FILTER (isfinite(amount)) AS amount
FROM quotes GROUP BY week_start, suffix
