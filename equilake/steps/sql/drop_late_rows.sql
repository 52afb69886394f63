-- uses: quote_rows, marks
SELECT src_seq, * EXCLUDE (src_seq, ts_code) FROM quote_rows q
WHERE NOT EXISTS (
    SELECT 1 FROM marks m WHERE m.security_id = q.security_id AND mark_date >= q.trade_date)
