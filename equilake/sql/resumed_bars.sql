-- The daily bars after both runs.
-- uses: bar_candidates
WITH first_run AS (SELECT * FROM bar_candidates WHERE run_no = 1 AND trade_date >= listed_on)
SELECT * EXCLUDE (listed_on) FROM first_run
UNION ALL
SELECT * EXCLUDE (listed_on) FROM bar_candidates c
WHERE run_no = 2 AND trade_date >= coalesce(
    (SELECT max(f.trade_date) + 1 FROM first_run f WHERE f.security_id = c.security_id), listed_on)
