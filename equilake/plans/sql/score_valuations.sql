-- uses: listings, run_scores
SELECT l.security_id, s.* EXCLUDE (run_no, security_id, row_count)
FROM listings l LEFT JOIN run_scores s ON s.security_id = l.security_id AND s.run_no = 2
