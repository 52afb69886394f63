-- The financials that each run would load into an empty table.
-- uses: run_listings, run_actuals, run_preliminaries
SELECT DISTINCT ON (run_no, security_id, fiscal_year, fiscal_period) * FROM (
    SELECT * FROM run_actuals SEMI JOIN run_listings USING (run_no, security_id)
    UNION ALL
    SELECT * EXCLUDE (end_date) FROM run_preliminaries p
    WHERE NOT EXISTS (
        SELECT 1 FROM run_actuals a
        WHERE a.run_no = p.run_no AND a.security_id = p.security_id
          AND last_day(make_date(a.fiscal_year, a.fiscal_period * 3, 1)) >= p.end_date))
ORDER BY status DESC
