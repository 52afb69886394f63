-- uses: trailing_figures
SELECT security_id, fiscal_year, fiscal_period, quarter_revenue, quarter_profit, quarter_cash_flow,
       ttm_revenue, ttm_profit, ttm_cash_flow
FROM trailing_figures
