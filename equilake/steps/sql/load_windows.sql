-- uses: pending_days
SELECT * FROM pending_days
