-- uses: listings
SELECT security_id, starts::DATE AS first_day, least(starts::DATE + 4999, ends) AS last_day,
       row_number() OVER (PARTITION BY security_id ORDER BY starts)::INT AS range_no
FROM (SELECT security_id, last_day AS ends,
             unnest(generate_series(listed_on, last_day, INTERVAL 5000 DAY)) AS starts
      FROM listings)
