-- uses: quotes, shares, trailing_figures
SELECT DISTINCT ON (q.security_id, trade_date)
       q.security_id, trade_date, close * total_share * 10000 AS market_value,
       fiscal_year, fiscal_period,
       market_value / nullif(net_assets, 0) AS pb, market_value / nullif(ttm_revenue, 0) AS ps,
       market_value / nullif(ttm_profit, 0) AS pe, market_value / nullif(ttm_cash_flow, 0) AS pcf
FROM quotes q
JOIN shares USING (security_id, trade_date)
LEFT JOIN trailing_figures t ON t.security_id = q.security_id AND published_on < trade_date
WHERE close > 0 AND isfinite(close) AND total_share > 0 AND isfinite(total_share)
ORDER BY fiscal_year DESC, fiscal_period DESC
