-- uses: listings, forecast_rows, fiscal_months
SELECT DISTINCT ON (security_id, end_date)
       security_id, year(end_date)::INT AS fiscal_year, fiscal_period, 0 AS seq,
       ann_date AS published_on, subject, change_reason AS content
FROM forecast_rows
JOIN listings USING (security_id)
JOIN fiscal_months ON month_no = month(end_date)
WHERE ann_date BETWEEN listed_on AND last_day
ORDER BY ann_date DESC, src_seq DESC
