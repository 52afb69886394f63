-- Every combination of feed rows that each run could turn into a bar, before its window starts.
-- uses: run_listings, quote_rows, factor_rows, share_rows, flow_rows
SELECT l.run_no, l.listed_on, q.security_id, q.trade_date, open, close, high, low,
       vol * 100 AS volume, amount * 1000 AS amount,
       total_share * 10000 AS total_shares, float_share * 10000 AS float_shares, adj_factor,
       buy_small, sell_small, buy_medium, sell_medium,
       buy_large, sell_large, buy_xlarge, sell_xlarge
FROM run_listings l
JOIN quote_rows q ON q.security_id = l.security_id AND q.trade_date <= l.last_day
JOIN factor_rows f ON (f.security_id, f.trade_date) = (q.security_id, q.trade_date)
JOIN share_rows s ON (s.security_id, s.trade_date) = (q.security_id, q.trade_date)
LEFT JOIN flow_rows m ON m.security_id = q.security_id AND m.trade_date = q.trade_date
                     AND m.landed_on <= l.landed_by
WHERE greatest(q.landed_on, f.landed_on, s.landed_on) <= l.landed_by
