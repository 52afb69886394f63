SELECT ts_code, count(*) AS row_count, translate(ts_code, '-', '.') AS requested_code
FROM index_basic GROUP BY ts_code
