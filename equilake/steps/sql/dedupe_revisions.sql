-- uses: winning_statements
SELECT security_id, end_date, bool_or(feed = 'balancesheet') AS has_balancesheet,
       max(net_assets) FILTER (feed = 'balancesheet') AS net_assets,
       bool_or(feed = 'income') AS has_income, max(revenue) FILTER (feed = 'income') AS revenue,
       max(net_profit) FILTER (feed = 'income') AS net_profit,
       bool_or(feed = 'cashflow') AS has_cashflow,
       max(operating_cash_flow) FILTER (feed = 'cashflow') AS operating_cash_flow
FROM winning_statements GROUP BY security_id, end_date
