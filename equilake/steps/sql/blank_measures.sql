-- uses: results
SELECT * FROM results WHERE status = 'F'
