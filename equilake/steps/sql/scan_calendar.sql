-- uses: open_days
SELECT exchange_id, trade_date FROM open_days
