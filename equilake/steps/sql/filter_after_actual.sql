-- uses: results, listings
SELECT * FROM results p SEMI JOIN listings USING (security_id)
WHERE status = 'F' AND NOT EXISTS (
    SELECT 1 FROM results a
    WHERE a.status = 'A' AND a.security_id = p.security_id
      AND last_day(make_date(a.fiscal_year, a.fiscal_period * 3, 1)) >= p.end_date)
