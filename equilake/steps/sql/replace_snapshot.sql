-- uses: last_snapshot
SELECT * FROM last_snapshot
