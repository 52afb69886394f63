-- uses: forecast_rows
SELECT type, p_change_min, p_change_max, subject, count(*) AS row_count
FROM forecast_rows GROUP BY ALL
