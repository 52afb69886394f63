-- uses: open_days
SELECT exchange_id, trade_date FROM open_days WHERE trade_date < DATE '2025-03-17'
