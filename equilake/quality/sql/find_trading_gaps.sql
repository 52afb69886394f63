-- uses: listings, quotes
WITH calendar AS (
    SELECT DISTINCT ON (exchange, cal_date)
           exchange AS exchange_id, feed_date(cal_date) AS trade_date, is_open
    FROM trade_cal ORDER BY src_seq DESC),
considered AS (
    SELECT security_id, trade_date, q.src_seq IS NULL AS is_missing,
           count(q.src_seq) OVER (PARTITION BY security_id ORDER BY trade_date) AS quotes_so_far,
           trade_date = max(trade_date) OVER (PARTITION BY security_id) AS is_last
    FROM listings
    JOIN (SELECT security_id, min(trade_date) AS first_quoted FROM quotes GROUP BY ALL)
        USING (security_id)
    JOIN calendar USING (exchange_id)
    LEFT JOIN quotes q USING (security_id, trade_date)
    WHERE is_open = '1'
      AND trade_date BETWEEN greatest(listed_on, first_quoted) AND DATE '2025-03-17'
      AND (delisted_on IS NULL OR trade_date < delisted_on))
SELECT security_id, min(trade_date) AS first_missing, max(trade_date) AS last_missing,
       count(*)::INT AS missing_days, bool_or(is_last) AS is_ongoing
FROM considered WHERE is_missing
GROUP BY security_id, quotes_so_far
