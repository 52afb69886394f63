-- The preliminary result of each period as each run sees it, whether or not it is still needed.
-- uses: run_listings, express_rows, fiscal_months
SELECT DISTINCT ON (run_no, security_id, fiscal_year, fiscal_period)
       run_no, security_id, year(end_date)::INT AS fiscal_year, fiscal_period, 'F' AS status,
       coalesce(ann_date, end_date) AS published_on, net_assets, revenue,
       NULL::DOUBLE AS net_profit, NULL::DOUBLE AS operating_cash_flow, end_date
FROM express_rows
JOIN run_listings USING (security_id)
JOIN fiscal_months ON month_no = month(end_date)
WHERE landed_on <= landed_by
ORDER BY end_date DESC, is_audit DESC NULLS FIRST, src_seq DESC
