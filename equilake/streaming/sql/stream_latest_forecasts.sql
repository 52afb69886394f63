-- uses: forecast_rows
SELECT security_id, end_date,
       min(ann_date) AS first_on, first(type ORDER BY ann_date, src_seq) AS first_type,
       max(ann_date) AS latest_on, last(type ORDER BY ann_date, src_seq) AS latest_type,
       nullif(last(p_change_min ORDER BY ann_date, src_seq), 'NaN') AS p_change_min,
       nullif(last(p_change_max ORDER BY ann_date, src_seq), 'NaN') AS p_change_max,
       count(*) AS version_count, first_type IS DISTINCT FROM latest_type AS type_changed
FROM forecast_rows GROUP BY security_id, end_date
