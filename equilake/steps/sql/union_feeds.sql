-- uses: quote_rows, share_rows, factor_rows, flow_rows
SELECT security_id, trade_date, src_seq AS daily_seq, open, close, high, low,
       vol * 100 AS volume, amount * 1000 AS amount
FROM quote_rows
UNION ALL BY NAME
SELECT security_id, trade_date, src_seq AS daily_basic_seq,
       total_share * 10000 AS total_shares, float_share * 10000 AS float_shares
FROM share_rows
UNION ALL BY NAME
SELECT security_id, trade_date, src_seq AS adj_factor_seq, adj_factor FROM factor_rows
UNION ALL BY NAME
SELECT security_id, trade_date, src_seq AS moneyflow_seq, COLUMNS('_(small|medium|x?large)$')
FROM flow_rows
