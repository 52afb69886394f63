-- uses: run_actuals
SELECT * EXCLUDE (run_no, status) FROM run_actuals WHERE run_no = 2
