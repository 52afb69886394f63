SELECT DISTINCT ON (src_seq) src_seq,
       CASE WHEN ts_code IS NULL THEN 'no_code'
            WHEN feed_date(trade_date) IS NULL THEN 'bad_date'
            ELSE 'ok' END AS verdict,
       replace(ts_code, '.', '-') AS security_id, feed_date(trade_date) AS trade_date,
       open, close, high, low, vol, amount, landed_on
FROM daily
