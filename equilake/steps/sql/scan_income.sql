-- uses: statement_rows
SELECT src_seq, security_id, r.end_date, r.ann_date, r.update_flag, s.revenue, n_income_attr_p
FROM statement_rows r JOIN fin_statements s USING (src_seq, feed) WHERE feed = 'income'
