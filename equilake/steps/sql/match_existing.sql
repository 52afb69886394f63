-- uses: run_listings
WITH described AS (SELECT * EXCLUDE (landed_by, last_day) FROM run_listings)
SELECT * EXCLUDE (run_no),
       CASE WHEN count(*) = 2 THEN 'unchanged'
            WHEN security_id IN (SELECT security_id FROM described WHERE run_no = 1) THEN 'updated'
            ELSE 'inserted' END AS change_kind
FROM described
GROUP BY security_id, exchange_id, symbol, name, listed_on, delisted_on
HAVING max(run_no) = 2
