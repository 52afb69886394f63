-- uses: quote_rows
SELECT src_seq, * EXCLUDE (src_seq, ts_code) FROM quote_rows
