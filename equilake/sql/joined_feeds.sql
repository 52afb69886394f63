-- Every combination of a quote, a share count and a factor of one security and day.
-- uses: quote_rows, share_rows, factor_rows
SELECT security_id, trade_date, open, close, high, low, vol * 100 AS volume,
       amount * 1000 AS amount, total_share * 10000 AS total_shares,
       float_share * 10000 AS float_shares, adj_factor
FROM quote_rows
JOIN share_rows USING (security_id, trade_date)
JOIN factor_rows USING (security_id, trade_date)
