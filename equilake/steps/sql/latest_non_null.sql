-- uses: ratios
PIVOT (SELECT DISTINCT ON (security_id, metric) security_id, metric, value
       FROM ratios ORDER BY value IS NULL, trade_date DESC, bar_id DESC)
ON metric IN ('pb', 'ps', 'pe', 'pcf') USING max(value)
