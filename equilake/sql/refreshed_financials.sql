-- The financials after the second run has been upserted into those of the first.
-- uses: listings, run_actuals, run_preliminaries, run_financials
WITH with_actuals AS (
    SELECT DISTINCT ON (security_id, fiscal_year, fiscal_period) * FROM (
        SELECT * FROM run_financials WHERE run_no = 1
        UNION ALL
        SELECT * FROM run_actuals SEMI JOIN listings USING (security_id) WHERE run_no = 2)
    ORDER BY run_no DESC)
SELECT DISTINCT ON (security_id, fiscal_year, fiscal_period) * EXCLUDE (run_no) FROM (
    SELECT * FROM with_actuals
    UNION ALL
    SELECT * EXCLUDE (end_date) FROM run_preliminaries p
    WHERE run_no = 2 AND NOT EXISTS (
        SELECT 1 FROM with_actuals a
        WHERE a.security_id = p.security_id AND a.status = 'A'
          AND last_day(make_date(a.fiscal_year, a.fiscal_period * 3, 1)) >= p.end_date))
ORDER BY run_no DESC, status DESC
