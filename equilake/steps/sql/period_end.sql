-- uses: statement_rows, fiscal_months
SELECT end_date, count(*) AS row_count, year(end_date)::INT AS fiscal_year, fiscal_period,
       make_date(fiscal_year, 3 * fiscal_period, [31, 30, 30, 31][fiscal_period]) AS standard_end
FROM statement_rows JOIN fiscal_months ON month_no = month(end_date)
GROUP BY end_date, fiscal_period
