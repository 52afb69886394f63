-- uses: winning_express
SELECT src_seq, security_id, w.ann_date, w.end_date,
       e.* EXCLUDE (src_seq, ts_code, ann_date, end_date)
FROM winning_express w JOIN express e USING (src_seq)
