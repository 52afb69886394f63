-- uses: bar_candidates
SELECT * EXCLUDE (run_no, listed_on) FROM bar_candidates
WHERE run_no = 2 AND trade_date >= listed_on
