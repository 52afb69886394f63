-- uses: statement_rows
SELECT src_seq, security_id, r.end_date, r.ann_date, r.update_flag, total_hldr_eqy_exc_min_int
FROM statement_rows r JOIN fin_statements USING (src_seq, feed) WHERE feed = 'balancesheet'
