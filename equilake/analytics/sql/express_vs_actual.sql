-- uses: express_rows, fiscal_months, financials
WITH winners AS (
    SELECT DISTINCT ON (security_id, fiscal_year, fiscal_period)
           *, year(end_date)::INT AS fiscal_year
    FROM express_rows JOIN fiscal_months ON month_no = month(end_date)
    ORDER BY end_date DESC, is_audit DESC NULLS FIRST, src_seq DESC)
SELECT security_id, fiscal_year, fiscal_period, is_audit,
       (published_on - ann_date)::INT AS lead_days,
       CASE WHEN isfinite(w.revenue) AND isfinite(a.revenue) AND a.revenue <> 0
            THEN (w.revenue - a.revenue) / abs(a.revenue) END AS revenue_error,
       CASE WHEN isfinite(w.net_assets) AND isfinite(a.net_assets) AND a.net_assets <> 0
            THEN (w.net_assets - a.net_assets) / abs(a.net_assets) END AS net_assets_error
FROM winners w JOIN financials a USING (security_id, fiscal_year, fiscal_period)
WHERE status = 'A'
