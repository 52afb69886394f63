-- uses: industries, latest_members, prices
WITH moves AS (
    SELECT * FROM latest_members JOIN industries USING (index_id) JOIN prices USING (security_id)
    WHERE daily_return IS NOT NULL)
SELECT index_id, a.security_id AS security_a, b.security_id AS security_b, count(*) AS common_days,
       CASE WHEN min(a.daily_return) < max(a.daily_return)
             AND min(b.daily_return) < max(b.daily_return)
            THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM moves a JOIN moves b USING (index_id, trade_date)
WHERE a.security_id < b.security_id
GROUP BY index_id, security_a, security_b
HAVING common_days >= 60
