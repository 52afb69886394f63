-- uses: factors, shares
WITH observed(security_id, trade_date, measure, new_value) AS (
    SELECT security_id, trade_date, 'adj_factor', adj_factor FROM factors
    UNION ALL SELECT security_id, trade_date, 'total_share', total_share FROM shares
    UNION ALL SELECT security_id, trade_date, 'float_share', float_share FROM shares),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY security_id, measure ORDER BY trade_date)
            - row_number() OVER (PARTITION BY security_id, measure, new_value ORDER BY trade_date)
           AS island
    FROM observed WHERE new_value > 0 AND isfinite(new_value))
SELECT security_id, measure, min(trade_date) AS valid_from,
       lead(min(trade_date)) OVER in_order - 1 AS valid_to,
       new_value, lag(new_value) OVER in_order AS old_value, count(*)::INT AS day_count
FROM islands
GROUP BY security_id, measure, new_value, island
WINDOW in_order AS (PARTITION BY security_id, measure ORDER BY min(trade_date))
