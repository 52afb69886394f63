-- uses: statement_rows, fiscal_months
SELECT end_date, count(*) AS row_count, year(end_date)::INT AS fiscal_year, fiscal_period
FROM statement_rows JOIN fiscal_months ON month_no = month(end_date)
GROUP BY end_date, fiscal_period
