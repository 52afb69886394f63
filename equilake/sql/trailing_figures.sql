-- Actual periods with their single-quarter and trailing-twelve-month figures.
-- uses: financials
WITH actuals AS (SELECT * FROM financials WHERE status = 'A')
SELECT a.*,
       a.revenue - if(a.fiscal_period = 1, 0, q.revenue) AS quarter_revenue,
       a.net_profit - if(a.fiscal_period = 1, 0, q.net_profit) AS quarter_profit,
       a.operating_cash_flow - if(a.fiscal_period = 1, 0, q.operating_cash_flow)
           AS quarter_cash_flow,
       if(a.fiscal_period = 4, a.revenue, a.revenue + y.revenue - s.revenue) AS ttm_revenue,
       if(a.fiscal_period = 4, a.net_profit, a.net_profit + y.net_profit - s.net_profit)
           AS ttm_profit,
       if(a.fiscal_period = 4, a.operating_cash_flow,
          a.operating_cash_flow + y.operating_cash_flow - s.operating_cash_flow) AS ttm_cash_flow
FROM actuals a
LEFT JOIN actuals q ON q.security_id = a.security_id AND q.fiscal_year = a.fiscal_year
                   AND q.fiscal_period = a.fiscal_period - 1
LEFT JOIN actuals y ON y.security_id = a.security_id AND y.fiscal_year = a.fiscal_year - 1
                   AND y.fiscal_period = 4
LEFT JOIN actuals s ON s.security_id = a.security_id AND s.fiscal_year = a.fiscal_year - 1
                   AND s.fiscal_period = a.fiscal_period
