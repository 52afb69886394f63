-- uses: open_days
SELECT max(trade_date) AS trade_date FROM open_days WHERE trade_date < DATE '2025-03-17'
