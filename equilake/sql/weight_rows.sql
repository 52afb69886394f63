-- Usable index-weight rows, repeats included.
SELECT replace(index_code, '.', '-') AS index_id, replace(con_code, '.', '-') AS security_id,
       feed_date(w.trade_date) AS trade_date, weight, src_seq, landed_on
FROM index_weight w
WHERE index_code IS NOT NULL AND con_code IS NOT NULL AND feed_date(w.trade_date) IS NOT NULL
