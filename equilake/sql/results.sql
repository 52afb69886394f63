-- The actual and the preliminary result of every report, for known and unknown securities.
-- uses: winning_statements, winning_express, fiscal_months
WITH offered AS (
    SELECT security_id, end_date, 'A' AS status,
           least(b.ann_date, i.ann_date, c.ann_date) AS ann_date,
           b.net_assets, i.revenue, i.net_profit, c.operating_cash_flow
    FROM winning_statements b
    JOIN winning_statements i USING (security_id, end_date)
    JOIN winning_statements c USING (security_id, end_date)
    WHERE b.feed = 'balancesheet' AND i.feed = 'income' AND c.feed = 'cashflow'
    UNION ALL
    SELECT security_id, end_date, 'F', ann_date, net_assets, revenue, NULL, NULL
    FROM winning_express)
SELECT security_id, end_date, year(end_date)::INT AS fiscal_year, fiscal_period, status,
       coalesce(ann_date, end_date) AS published_on,
       net_assets, revenue, net_profit, operating_cash_flow
FROM offered JOIN fiscal_months ON month_no = month(end_date)
