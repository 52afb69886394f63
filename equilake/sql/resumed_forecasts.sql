-- The forecast log after both runs.
-- uses: run_listings, forecast_rows, fiscal_months
WITH seen AS (
    SELECT * FROM forecast_rows JOIN run_listings USING (security_id)
    WHERE landed_on <= landed_by AND ann_date <= last_day),
first_run AS (SELECT * FROM seen WHERE run_no = 1 AND ann_date >= listed_on),
second_run AS (
    SELECT * FROM seen s
    WHERE run_no = 2 AND ann_date >= coalesce(
        (SELECT max(f.ann_date) + 1 FROM first_run f WHERE f.security_id = s.security_id),
        listed_on))
SELECT DISTINCT ON (run_no, security_id, end_date)
       run_no, security_id, year(end_date)::INT AS fiscal_year, fiscal_period, 0 AS seq,
       ann_date AS published_on, subject, change_reason AS content
FROM (SELECT * FROM first_run UNION ALL SELECT * FROM second_run)
JOIN fiscal_months ON month_no = month(end_date)
ORDER BY ann_date DESC, src_seq DESC
