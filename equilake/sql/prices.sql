-- Adjusted prices, with the return since the previous one.
-- uses: quotes, factors
SELECT security_id, trade_date, open, close, high, low, amount, adj_factor,
       close * adj_factor AS price, row_number() OVER by_day AS day_no,
       lag(close * adj_factor) OVER by_day AS previous_price,
       price / previous_price - 1 AS daily_return
FROM quotes JOIN factors USING (security_id, trade_date)
WHERE close > 0 AND isfinite(close) AND adj_factor > 0 AND isfinite(adj_factor)
WINDOW by_day AS (PARTITION BY security_id ORDER BY trade_date)
