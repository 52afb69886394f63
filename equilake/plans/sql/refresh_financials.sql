-- uses: refreshed_financials, run_financials
SELECT r.*, f.status AS first_status
FROM refreshed_financials r
LEFT JOIN (SELECT * FROM run_financials WHERE run_no = 1) f
    USING (security_id, fiscal_year, fiscal_period)
