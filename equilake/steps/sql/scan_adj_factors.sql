-- uses: factor_rows
SELECT src_seq, * EXCLUDE (src_seq, ts_code) FROM factor_rows
