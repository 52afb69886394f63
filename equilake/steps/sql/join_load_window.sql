-- uses: quote_rows, pending_days
SELECT src_seq, q.* EXCLUDE (src_seq, ts_code)
FROM quote_rows q JOIN pending_days USING (security_id)
WHERE trade_date BETWEEN first_day AND last_day
