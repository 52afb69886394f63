-- The actual result of each period as each run sees it, for known and unknown securities.
-- uses: runs, statement_rows, fiscal_months
WITH winners AS (
    SELECT DISTINCT ON (run_no, security_id, feed, end_date) *
    FROM statement_rows JOIN runs ON landed_on <= landed_by
    ORDER BY update_flag DESC NULLS FIRST, src_seq DESC)
SELECT run_no, security_id, year(end_date)::INT AS fiscal_year, fiscal_period, 'A' AS status,
       coalesce(least(b.ann_date, i.ann_date, c.ann_date), end_date) AS published_on,
       b.net_assets, i.revenue, i.net_profit, c.operating_cash_flow
FROM winners b
JOIN winners i USING (run_no, security_id, end_date)
JOIN winners c USING (run_no, security_id, end_date)
JOIN fiscal_months ON month_no = month(end_date)
WHERE b.feed = 'balancesheet' AND i.feed = 'income' AND c.feed = 'cashflow'
QUALIFY end_date = max(end_date) OVER (PARTITION BY run_no, security_id, fiscal_year, fiscal_period)
