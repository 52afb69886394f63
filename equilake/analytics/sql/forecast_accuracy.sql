-- uses: forecast_rows
WITH latest AS (
    SELECT DISTINCT ON (security_id, end_date)
           *, isfinite(p_change_min) AND isfinite(p_change_max) AS has_range
    FROM forecast_rows ORDER BY ann_date DESC, src_seq DESC),
profits AS (
    SELECT DISTINCT ON (security_id, ends)
           replace(ts_code, '.', '-') AS security_id, feed_date(end_date) AS ends,
           n_income_attr_p AS profit
    FROM fin_statements WHERE feed = 'income' ORDER BY update_flag DESC NULLS FIRST, src_seq DESC)
SELECT f.security_id, end_date, ann_date,
       CASE WHEN has_range THEN least(p_change_min, p_change_max) END AS low_pct,
       CASE WHEN has_range THEN greatest(p_change_min, p_change_max) END AS high_pct,
       CASE WHEN isfinite(n.profit) AND isfinite(b.profit) AND b.profit <> 0
            THEN 100 * (n.profit - b.profit) / abs(b.profit) END AS actual_pct,
       CASE WHEN actual_pct < low_pct THEN 'below'
            WHEN actual_pct > high_pct THEN 'above'
            WHEN actual_pct BETWEEN low_pct AND high_pct THEN 'within'
            ELSE 'unknown' END AS outcome
FROM latest f
LEFT JOIN profits n ON n.security_id = f.security_id AND n.ends = end_date
LEFT JOIN profits b ON b.security_id = f.security_id AND year(b.ends) = year(end_date) - 1
                   AND month(b.ends) = month(end_date) AND day(b.ends) = day(end_date)
