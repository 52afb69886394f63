-- uses: listings
SELECT delisted_on, count(*) AS row_count, last_day FROM listings GROUP BY ALL
