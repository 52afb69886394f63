-- uses: run_financials
SELECT DISTINCT ON (security_id, fiscal_year, fiscal_period) * EXCLUDE (run_no)
FROM run_financials ORDER BY run_no DESC
