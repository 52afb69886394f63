-- uses: prices
SELECT security_id, trade_date, price,
       CASE WHEN day_no >= 5 THEN avg(price) OVER (by_day ROWS 4 PRECEDING) END AS avg_5,
       CASE WHEN day_no >= 20 THEN avg(price) OVER (by_day ROWS 19 PRECEDING) END AS avg_20,
       CASE WHEN day_no >= 60 THEN avg(price) OVER (by_day ROWS 59 PRECEDING) END AS avg_60,
       max(price) OVER (by_day ROWS 249 PRECEDING) AS high_250,
       CASE WHEN count(daily_return) OVER (by_day ROWS 19 PRECEDING) = 20
            THEN stddev_samp(daily_return) OVER (by_day ROWS 19 PRECEDING) END AS volatility_20
FROM prices
WINDOW by_day AS (PARTITION BY security_id ORDER BY trade_date)
