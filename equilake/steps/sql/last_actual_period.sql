-- uses: financials
SELECT DISTINCT ON (security_id) * FROM financials WHERE status = 'A'
ORDER BY fiscal_year DESC, fiscal_period DESC
