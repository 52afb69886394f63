SELECT ts_code, count(*) AS row_count, translate(ts_code, '.', '-') AS security_id
FROM daily GROUP BY ts_code
