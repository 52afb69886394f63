-- uses: results, listings
SELECT * FROM results SEMI JOIN listings USING (security_id)
