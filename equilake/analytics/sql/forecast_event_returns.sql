-- uses: prices
WITH announcements AS (
    SELECT DISTINCT ON (security_id, announced)
           replace(ts_code, '.', '-') AS security_id, feed_date(ann_date) AS announced,
           coalesce(type, 'None') AS forecast_type
    FROM forecast WHERE announced IS NOT NULL ORDER BY src_seq DESC),
bases AS (
    SELECT forecast_type, p.security_id, price, day_no, unnest([1, 5, 20]) AS horizon
    FROM announcements e
    ASOF JOIN prices p ON p.security_id = e.security_id AND announced > trade_date
    WHERE announced - trade_date <= 10)
SELECT forecast_type, horizon, count(*) AS event_count, avg(p.price / b.price - 1) AS mean_return,
       count(*) FILTER (p.price / b.price - 1 > 0) / count(*) AS share_positive
FROM bases b JOIN prices p ON p.security_id = b.security_id AND p.day_no = b.day_no + horizon
GROUP BY forecast_type, horizon
