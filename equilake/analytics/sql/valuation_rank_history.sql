-- uses: ratios
WITH placed AS (
    SELECT bar_id, security_id, trade_date, metric,
           value / quantile_disc(value, 0.5) FILTER (value > 0) OVER own AS rate,
           percent_rank() OVER (own ORDER BY value NULLS LAST) AS rank
    FROM ratios WINDOW own AS (PARTITION BY security_id, metric))
PIVOT placed ON metric IN ('pb', 'ps', 'pe', 'pcf') USING max(rate) AS rate, max(rank) AS rank
