-- uses: month_ends, valuations
WITH last_pb AS (
    SELECT security_id, date_trunc('month', trade_date)::DATE AS month_start,
           arg_max(pb, trade_date) AS month_pb
    FROM valuations WHERE pb > 0 AND isfinite(pb) GROUP BY ALL),
placed AS (
    SELECT *, 5 * (row_number() OVER (PARTITION BY month_start ORDER BY month_pb, security_id) - 1)
              // count(*) OVER (PARTITION BY month_start) + 1 AS fifth
    FROM month_ends JOIN last_pb USING (security_id, month_start))
SELECT month_start, fifth::INT AS quintile, count(*) AS security_count, avg(month_pb) AS mean_pb,
       count(forward_return) AS return_count, avg(forward_return) AS mean_return
FROM placed GROUP BY month_start, fifth
