-- uses: share_rows
SELECT src_seq, * EXCLUDE (src_seq, ts_code) FROM share_rows
