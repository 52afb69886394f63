-- uses: listings, quote_rows
WITH numbered AS (
    SELECT *, unnest(range((last_day - listed_on) // 5000 + 1))::INT AS ranges_before
    FROM listings WHERE listed_on <= last_day),
ranges AS (
    SELECT security_id, ranges_before + 1 AS range_no, replace(security_id, '-', '.') AS ts_code,
           listed_on + 5000 * ranges_before AS starts, least(starts + 4999, last_day) AS ends
    FROM numbered)
SELECT security_id, range_no, ts_code,
       replace(starts::VARCHAR, '-', '') AS start_date, replace(ends::VARCHAR, '-', '') AS end_date,
       (SELECT count(DISTINCT trade_date) FROM quote_rows q
        WHERE q.ts_code = r.ts_code AND q.trade_date BETWEEN starts AND ends) AS landed_days
FROM ranges r
