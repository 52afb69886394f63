-- uses: weights, prices
WITH in_force AS (
    SELECT index_id, day, max(trade_date) AS trade_date
    FROM (SELECT DISTINCT index_id, trade_date FROM weights)
    JOIN (SELECT DISTINCT trade_date AS day FROM prices) ON trade_date < day
    GROUP BY index_id, day),
moves AS (
    SELECT index_id, day AS trade_date, count(*) AS member_count,
           sum(weight * daily_return) / sum(weight) AS index_return
    FROM in_force
    JOIN weights w USING (index_id, trade_date)
    JOIN prices p ON p.security_id = w.security_id AND p.trade_date = day
    WHERE weight > 0 AND isfinite(weight) AND daily_return IS NOT NULL
    GROUP BY index_id, day)
SELECT *, 1000 * product(1 + index_return) OVER (PARTITION BY index_id ORDER BY trade_date)
              AS index_level
FROM moves
