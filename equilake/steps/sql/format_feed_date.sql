-- uses: history
SELECT trade_date, count(*) AS row_count, replace(trade_date::VARCHAR, '-', '') AS feed_text
FROM history GROUP BY trade_date
