-- uses: prices
WITH paired AS (
    SELECT security_id, daily_return AS own,
           avg(daily_return) OVER (PARTITION BY trade_date) AS market
    FROM prices WHERE daily_return IS NOT NULL),
fits AS (
    SELECT security_id, regr_slope(own, market) AS beta, regr_intercept(own, market) AS alpha,
           CASE WHEN count(DISTINCT own) > 1 THEN corr(own, market) END AS correlation
    FROM paired GROUP BY security_id HAVING count(*) >= 20 AND count(DISTINCT market) > 1)
SELECT * FROM (SELECT security_id, count(*) AS return_count FROM paired GROUP BY security_id)
LEFT JOIN fits USING (security_id)
