-- uses: forecast_rows
SELECT DISTINCT ON (security_id, end_date) src_seq, * EXCLUDE (src_seq, ts_code, subject)
FROM forecast_rows ORDER BY ann_date DESC, src_seq DESC
