-- uses: open_days, weight_rows
SELECT index_id, security_id, weight FROM weight_rows
WHERE trade_date = (SELECT max(trade_date) FROM open_days WHERE trade_date < DATE '2025-03-17')
