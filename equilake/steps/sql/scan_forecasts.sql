-- uses: forecast_rows
SELECT src_seq, * EXCLUDE (src_seq, ts_code, subject) FROM forecast_rows
