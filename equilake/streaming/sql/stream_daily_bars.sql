-- uses: quotes, factors, shares, flows
SELECT security_id, trade_date, open, close, high, low, vol * 100 AS volume,
       amount * 1000 AS amount, total_share * 10000 AS total_shares,
       float_share * 10000 AS float_shares, adj_factor, buy_small, sell_small,
       buy_medium, sell_medium, buy_large, sell_large, buy_xlarge, sell_xlarge
FROM quotes
JOIN factors USING (security_id, trade_date)
JOIN shares USING (security_id, trade_date)
LEFT JOIN flows USING (security_id, trade_date)
