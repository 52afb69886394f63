-- The financials, from all landed rows.
-- uses: run_financials
SELECT * EXCLUDE (run_no) FROM run_financials WHERE run_no = 2
