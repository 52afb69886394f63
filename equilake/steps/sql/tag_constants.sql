-- uses: results, listings
SELECT security_id, end_date, status FROM results SEMI JOIN listings USING (security_id)
