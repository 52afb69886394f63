SELECT trade_date, count(*) AS row_count, feed_date(trade_date) AS day
FROM daily GROUP BY trade_date
