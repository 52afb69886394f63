-- uses: winning_statements
WITH reports AS (
    SELECT end_date, max(ann_date) FILTER (feed = 'balancesheet') AS balancesheet_on,
           max(ann_date) FILTER (feed = 'income') AS income_on,
           max(ann_date) FILTER (feed = 'cashflow') AS cashflow_on
    FROM winning_statements GROUP BY security_id, end_date)
SELECT *, count(*) AS row_count,
       coalesce(list_min([balancesheet_on, income_on, cashflow_on]), end_date) AS published_on
FROM reports GROUP BY ALL
