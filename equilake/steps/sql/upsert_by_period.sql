-- uses: refreshed_financials
SELECT * FROM refreshed_financials
