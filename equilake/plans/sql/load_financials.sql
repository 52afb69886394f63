-- uses: financials
SELECT * FROM financials
