-- The days that each security still needs after its mark.
-- uses: listings, marks
SELECT security_id, coalesce(mark_date + 1, listed_on) AS first_day, last_day
FROM listings LEFT JOIN marks USING (security_id) WHERE first_day <= last_day
