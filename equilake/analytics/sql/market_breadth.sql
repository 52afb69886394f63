-- uses: prices, shares
SELECT trade_date, count(*) AS security_count,
       count(*) FILTER (price > previous_price) AS advancers,
       count(*) FILTER (price < previous_price) AS decliners,
       count(*) FILTER (price = previous_price) AS unchanged,
       quantile_disc(daily_return, 0.5) AS median_return,
       sum(amount * 1000) FILTER (isfinite(amount)) AS total_amount,
       sum(close * total_share * 10000) FILTER (total_share > 0 AND isfinite(total_share))
           AS market_value
FROM prices LEFT JOIN shares USING (security_id, trade_date)
GROUP BY trade_date
