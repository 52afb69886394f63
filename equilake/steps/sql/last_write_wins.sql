-- uses: listings
SELECT * EXCLUDE (last_day) FROM listings
