-- uses: ratios
WITH last_rows AS (
    SELECT DISTINCT ON (security_id, trade_date, metric) * FROM ratios ORDER BY bar_id DESC),
scored AS (
    SELECT security_id, l.trade_date, metric,
           if(metric = 'pb', arg_max(h.value, (h.trade_date, h.bar_id)), l.value)
               / quantile_disc(h.value, 0.5) FILTER (h.value > 0) AS rate,
           CASE WHEN rate IS NOT NULL
                THEN count(h.value) FILTER (h.value < l.value OR l.value IS NULL)
                     / greatest(count(*) - 1, 1) END AS rank
    FROM last_rows l JOIN ratios h USING (security_id, metric)
    WHERE h.trade_date <= l.trade_date
    GROUP BY security_id, l.trade_date, metric, l.value)
PIVOT scored ON metric IN ('pb', 'ps', 'pe', 'pcf') USING max(rate) AS rate, max(rank) AS rank
