-- Usable versions of the forecasts, with their subject line.
SELECT replace(ts_code, '.', '-') AS security_id,
       * REPLACE (feed_date(f.ann_date) AS ann_date, feed_date(f.end_date) AS end_date),
       printf('%s (%.4f%% - %.4f%%)', coalesce(type, 'None'),
              coalesce(nullif(p_change_min, 'NaN'), 'NaN'),
              coalesce(nullif(p_change_max, 'NaN'), 'NaN')) AS subject
FROM forecast f
WHERE ts_code IS NOT NULL AND feed_date(f.ann_date) IS NOT NULL
  AND feed_date(f.end_date) IS NOT NULL
