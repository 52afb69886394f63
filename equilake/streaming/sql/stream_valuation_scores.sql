-- uses: run_scores
SELECT * EXCLUDE (run_no) FROM run_scores WHERE run_no = 2
