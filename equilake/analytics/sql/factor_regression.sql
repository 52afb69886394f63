-- Size is regressed out of both value and the return; what is left gives the value slope.
-- uses: month_ends, shares, valuations
WITH observations AS (
    SELECT month_start, forward_return AS y, ln(close * total_share * 10000) AS size,
           -ln(pb) AS value
    FROM month_ends
    JOIN shares USING (security_id, trade_date)
    JOIN valuations USING (security_id, trade_date)
    WHERE total_share > 0 AND isfinite(total_share) AND pb > 0 AND isfinite(pb)
      AND forward_return IS NOT NULL),
residuals AS (
    SELECT *, value - regr_slope(value, size) OVER monthly * size AS pure_value
    FROM observations WINDOW monthly AS (PARTITION BY month_start)),
sloped AS (
    SELECT *, regr_slope(y, pure_value) OVER (PARTITION BY month_start) AS slope FROM residuals),
fits AS (
    SELECT month_start, regr_intercept(y - slope * value, size) AS intercept,
           regr_slope(y - slope * value, size) AS size_slope, any_value(slope) AS value_slope,
           regr_r2(y, size) + regr_r2(y, pure_value) AS r_squared
    FROM sloped WHERE isfinite(slope) GROUP BY month_start
    HAVING count(*) >= 10 AND min(y) < max(y) AND var_pop(pure_value) > 1e-12 * var_pop(value))
SELECT * FROM (SELECT month_start, count(*) AS security_count FROM observations GROUP BY ALL)
LEFT JOIN fits USING (month_start)
