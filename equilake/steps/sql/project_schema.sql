-- uses: forecast_rows, fiscal_months
SELECT security_id, year(end_date)::INT AS fiscal_year, fiscal_period, 0 AS seq,
       ann_date AS published_on, subject, change_reason AS content
FROM forecast_rows JOIN fiscal_months ON month_no = month(end_date)
