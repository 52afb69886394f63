-- uses: listings, financials
WITH numbered AS (SELECT *, fiscal_year * 4 + fiscal_period AS period_no FROM financials),
latest AS (
    SELECT *, min(period_no) OVER own AS first_no, count(*) OVER own AS actuals
    FROM numbered WHERE status = 'A'
    WINDOW own AS (PARTITION BY security_id)
    QUALIFY period_no = max(period_no) OVER own)
SELECT s.security_id, fiscal_year AS last_year, fiscal_period AS last_period,
       last_day(make_date(fiscal_year, fiscal_period * 3, 1)) AS last_period_end,
       published_on AS last_published_on,
       (period_no - first_no + 1 - actuals)::INT AS missing_periods,
       coalesce(actuals, 0)::INT AS actual_count,
       (SELECT count(*)::INT FROM numbered f
        WHERE f.security_id = s.security_id AND f.status = 'F'
          AND f.period_no > coalesce(l.period_no, 0)) AS pending_count
FROM listings s LEFT JOIN latest l USING (security_id)
