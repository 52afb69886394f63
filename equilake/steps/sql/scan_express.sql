-- uses: express_rows
SELECT src_seq, security_id, r.ann_date, r.end_date,
       e.* EXCLUDE (src_seq, ts_code, ann_date, end_date)
FROM express_rows r JOIN express e USING (src_seq)
