-- uses: bar_candidates
SELECT security_id, count(*) AS bar_count, count(*) AS id_count,
       count(DISTINCT trade_date) AS day_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       sum(volume) FILTER (isfinite(volume)) AS total_volume
FROM bar_candidates WHERE run_no = 2 AND trade_date >= listed_on
GROUP BY security_id
