-- uses: runs, quote_rows, factor_rows, share_rows
WITH states AS (
    SELECT DISTINCT ON (run_no, security_id, trade_date)
           run_no, security_id, trade_date, open, close, high, low,
           vol * 100 AS volume, q.amount * 1000 AS amount,
           total_share * 10000 AS total_shares, float_share * 10000 AS float_shares, adj_factor,
           [open, close, high, low, volume, q.amount * 1000, total_shares, float_shares, adj_factor]
               AS measures
    FROM quote_rows q
    JOIN factor_rows f USING (security_id, trade_date)
    JOIN share_rows s USING (security_id, trade_date)
    JOIN runs ON greatest(q.landed_on, f.landed_on, s.landed_on) <= landed_by
    ORDER BY q.src_seq DESC, f.src_seq DESC, s.src_seq DESC)
SELECT n.* EXCLUDE (run_no, measures),
       CASE WHEN o.run_no IS NULL THEN 'inserted'
            WHEN n.measures IS DISTINCT FROM o.measures THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM states n
LEFT JOIN (SELECT * FROM states WHERE run_no = 1) o USING (security_id, trade_date)
WHERE n.run_no = 2
