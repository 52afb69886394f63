-- uses: run_listings, run_scores, run_actuals, run_preliminaries, run_financials
-- uses: bar_candidates, forecast_rows
WITH stored AS (
    SELECT *, coalesce(delisted_on - 1, DATE '2025-03-17') AS later_last_day,
           security_id IN (SELECT replace(ts_code, '.', '-') FROM express
                           WHERE landed_on >= DATE '2025-01-01' AND ts_code IS NOT NULL) AS is_named
    FROM run_listings WHERE run_no = 1),
named AS (SELECT * FROM stored WHERE is_named),
first_bars AS (SELECT * FROM bar_candidates WHERE run_no = 1 AND trade_date >= listed_on),
bars AS (
    SELECT security_id, trade_date FROM first_bars
    UNION ALL
    SELECT security_id, trade_date FROM named n
    JOIN quote_rows USING (security_id)
    JOIN factor_rows USING (security_id, trade_date)
    JOIN share_rows USING (security_id, trade_date)
    LEFT JOIN flow_rows USING (security_id, trade_date)
    WHERE trade_date <= later_last_day AND trade_date >= coalesce(
        (SELECT max(f.trade_date) + 1 FROM first_bars f WHERE f.security_id = n.security_id),
        listed_on)),
first_forecasts AS (
    SELECT security_id, max(ann_date) AS ann_date FROM stored JOIN forecast_rows USING (security_id)
    WHERE landed_on <= landed_by AND ann_date BETWEEN listed_on AND last_day
    GROUP BY security_id, end_date),
logged AS (
    SELECT * FROM first_forecasts
    UNION ALL
    SELECT security_id, max(ann_date) FROM named n JOIN forecast_rows USING (security_id)
    WHERE ann_date <= later_last_day AND ann_date >= coalesce(
        (SELECT max(f.ann_date) + 1 FROM first_forecasts f WHERE f.security_id = n.security_id),
        listed_on)
    GROUP BY security_id, end_date),
with_actuals AS (
    SELECT DISTINCT ON (security_id, fiscal_year, fiscal_period) * FROM (
        SELECT * FROM run_financials WHERE run_no = 1
        UNION ALL
        SELECT * FROM run_actuals SEMI JOIN named USING (security_id) WHERE run_no = 2)
    ORDER BY run_no DESC),
periods AS (
    SELECT DISTINCT ON (security_id, fiscal_year, fiscal_period) * FROM (
        SELECT * FROM with_actuals
        UNION ALL
        SELECT * EXCLUDE (end_date) FROM run_preliminaries p SEMI JOIN named USING (security_id)
        WHERE run_no = 2 AND NOT EXISTS (
            SELECT 1 FROM with_actuals a
            WHERE a.security_id = p.security_id AND a.status = 'A'
              AND last_day(make_date(a.fiscal_year, a.fiscal_period * 3, 1)) >= p.end_date))
    ORDER BY run_no DESC, status DESC)
SELECT s.security_id, is_named,
       (SELECT count(*) FROM bars WHERE security_id = s.security_id) AS bar_count,
       (SELECT max(trade_date) FROM bars WHERE security_id = s.security_id) AS last_bar_date,
       (SELECT count(*) FROM periods WHERE security_id = s.security_id AND status = 'A')
           AS actual_count,
       (SELECT count(*) FROM periods WHERE security_id = s.security_id AND status = 'F')
           AS preliminary_count,
       (SELECT count(*) FROM logged WHERE security_id = s.security_id) AS forecast_count,
       (SELECT max(ann_date) FROM logged WHERE security_id = s.security_id) AS last_forecast_on,
       r.* EXCLUDE (run_no, security_id, row_count)
FROM stored s
LEFT JOIN run_scores r ON r.security_id = s.security_id AND r.run_no = if(is_named, 2, 1)
