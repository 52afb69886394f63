-- The eight scores that each run computes for every security with a history.
-- uses: runs, ratios
WITH seen AS (
    SELECT *, percent_rank() OVER (
        PARTITION BY run_no, security_id, metric ORDER BY value NULLS LAST) AS place
    FROM ratios JOIN runs ON trade_date <= landed_by),
scored AS (
    SELECT run_no, security_id, metric, count(*) AS row_count,
           last(value ORDER BY trade_date, bar_id) FILTER (metric <> 'pb' OR value IS NOT NULL)
               / quantile_disc(value, 0.5) FILTER (value > 0) AS rate,
           CASE WHEN rate IS NOT NULL THEN last(place ORDER BY trade_date, bar_id) END AS rank
    FROM seen GROUP BY run_no, security_id, metric)
PIVOT scored ON metric IN ('pb', 'ps', 'pe', 'pcf') USING max(rate) AS rate, max(rank) AS rank
