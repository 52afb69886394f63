-- Usable versions of the preliminary reports.
SELECT src_seq, landed_on, replace(ts_code, '.', '-') AS security_id, is_audit,
       feed_date(e.ann_date) AS ann_date, feed_date(e.end_date) AS end_date,
       nullif(total_hldr_eqy_exc_min_int, 'NaN') AS net_assets, nullif(revenue, 'NaN') AS revenue
FROM express e
WHERE ts_code IS NOT NULL AND feed_date(e.end_date) IS NOT NULL
  AND (e.ann_date IS NULL OR feed_date(e.ann_date) IS NOT NULL)
