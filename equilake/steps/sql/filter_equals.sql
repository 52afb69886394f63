-- uses: financials
SELECT * FROM financials WHERE status = 'A'
