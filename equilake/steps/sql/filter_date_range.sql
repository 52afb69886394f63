-- uses: quote_rows
SELECT src_seq, * EXCLUDE (src_seq, ts_code) FROM quote_rows
WHERE trade_date BETWEEN DATE '2024-03-18' AND DATE '2025-03-17'
