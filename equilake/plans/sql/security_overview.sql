-- uses: listings, run_scores, bar_candidates, financials, forecast_rows, fiscal_months
-- uses: open_days, weight_rows, catalogue
WITH last_bars AS (
    SELECT security_id, trade_date, close, total_shares FROM bar_candidates
    WHERE run_no = 2 AND trade_date >= listed_on
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY security_id)),
last_days AS (SELECT DISTINCT security_id, trade_date AS last_bar_date FROM last_bars),
closes AS (
    SELECT DISTINCT ON (security_id) security_id, close, close * total_shares AS market_value
    FROM last_bars
    WHERE close > 0 AND isfinite(close) AND total_shares > 0 AND isfinite(total_shares)
    ORDER BY close DESC, total_shares DESC),
last_results AS (
    SELECT DISTINCT ON (security_id) * FROM financials
    ORDER BY fiscal_year DESC, fiscal_period DESC),
logged AS (
    SELECT DISTINCT ON (security_id, end_date) * FROM forecast_rows
    JOIN listings USING (security_id) JOIN fiscal_months ON month_no = month(end_date)
    WHERE ann_date BETWEEN listed_on AND last_day ORDER BY ann_date DESC, src_seq DESC),
last_forecasts AS (
    SELECT DISTINCT ON (security_id) security_id, ann_date, subject FROM logged
    ORDER BY ann_date DESC, year(end_date) DESC, fiscal_period DESC, subject DESC),
members AS (
    SELECT security_id, count(DISTINCT index_id) AS index_count
    FROM weight_rows SEMI JOIN catalogue USING (index_id)
    WHERE trade_date = (SELECT max(trade_date) FROM open_days WHERE trade_date < DATE '2025-03-17')
    GROUP BY security_id),
scores AS (SELECT * EXCLUDE (run_no, row_count) FROM run_scores WHERE run_no = 2)
SELECT security_id, name,
       CASE exchange_id WHEN 'SSE' THEN '上交所' WHEN 'SZSE' THEN '深交所' END AS exchange_name,
       last_bar_date, close, market_value,
       CASE WHEN exchange_name IS NOT NULL AND last_bar_date IS NOT NULL THEN (
           SELECT count(DISTINCT trade_date)::INT FROM open_days d
           WHERE d.exchange_id = l.exchange_id AND trade_date > last_bar_date
             AND trade_date <= least(last_day, DATE '2025-03-17')) END AS days_behind,
       fiscal_year, fiscal_period, status, revenue, net_profit,
       ann_date AS forecast_on, subject AS forecast_subject,
       coalesce(index_count, 0) AS index_count, scores.* EXCLUDE (security_id)
FROM listings l
LEFT JOIN last_days USING (security_id)
LEFT JOIN closes USING (security_id)
LEFT JOIN last_results USING (security_id)
LEFT JOIN last_forecasts USING (security_id)
LEFT JOIN members USING (security_id)
LEFT JOIN scores USING (security_id)
