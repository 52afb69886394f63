-- The security master, from all landed rows.
-- uses: run_listings
SELECT * EXCLUDE (run_no, landed_by) FROM run_listings WHERE run_no = 2
