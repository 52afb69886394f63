-- uses: financials
SELECT n.security_id, n.fiscal_year, n.fiscal_period, n.status,
       CASE WHEN isfinite(n.revenue) AND isfinite(b.revenue) AND b.revenue <> 0
            THEN (n.revenue - b.revenue) / abs(b.revenue) END AS revenue_growth,
       CASE WHEN isfinite(n.net_profit) AND isfinite(b.net_profit) AND b.net_profit <> 0
            THEN (n.net_profit - b.net_profit) / abs(b.net_profit) END AS profit_growth,
       CASE WHEN isfinite(n.net_profit) AND isfinite(n.revenue) AND n.revenue > 0
            THEN n.net_profit / n.revenue END AS net_margin,
       CASE WHEN isfinite(n.net_profit) AND isfinite(n.net_assets) AND n.net_assets > 0
            THEN n.net_profit / n.net_assets END AS return_on_equity,
       CASE WHEN isfinite(n.operating_cash_flow) AND isfinite(n.net_profit) AND n.net_profit > 0
            THEN n.operating_cash_flow / n.net_profit END AS cash_conversion
FROM financials n
LEFT JOIN financials b ON b.security_id = n.security_id AND b.fiscal_year = n.fiscal_year - 1
                      AND b.fiscal_period = n.fiscal_period
