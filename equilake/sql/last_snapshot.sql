-- The landed weights of the trading day before the second run.
-- uses: open_days
SELECT * FROM index_weight w
WHERE feed_date(w.trade_date)
      = (SELECT max(trade_date) FROM open_days WHERE trade_date < DATE '2025-03-17')
