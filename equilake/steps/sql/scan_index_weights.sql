SELECT * FROM index_weight WHERE trade_date = '20250317'
