-- uses: runs, open_days, run_listings, run_scores, weight_rows
-- uses: resumed_bars, resumed_forecasts, run_financials, refreshed_financials
WITH first_days AS (SELECT * FROM open_days WHERE landed_on <= DATE '2024-03-18'),
days AS (
    SELECT 1 AS run_no, trade_date FROM first_days
    UNION ALL
    SELECT 2, trade_date FROM open_days d
    WHERE trade_date > (SELECT coalesce(max(f.trade_date), DATE '0001-01-01') FROM first_days f
                        WHERE f.exchange_id = d.exchange_id)),
snapshot_days AS (
    SELECT r.run_no, max(trade_date) AS trade_date
    FROM runs r JOIN days d ON d.run_no <= r.run_no AND trade_date < as_of GROUP BY r.run_no),
kept(run_no, table_name, security_id, day, pb_rate) AS (
    SELECT run_no, unnest(['exchanges', 'exchanges']), NULL::VARCHAR, NULL::DATE, NULL::DOUBLE
    FROM runs
    UNION ALL
    SELECT r.run_no, 'trading_days', NULL, trade_date, NULL
    FROM runs r JOIN days d ON d.run_no <= r.run_no
    UNION ALL
    SELECT run_no, 'securities', security_id, NULL, pb_rate
    FROM run_listings LEFT JOIN run_scores USING (run_no, security_id)
    UNION ALL
    SELECT run_no, 'indices', NULL, NULL, NULL FROM index_basic JOIN runs ON landed_on <= landed_by
    WHERE ts_code IS NOT NULL AND market IN ('MSCI', 'CSI', 'SSE', 'SZSE', 'CICC', 'SW', 'OTH')
    GROUP BY run_no, replace(ts_code, '.', '-')
    UNION ALL
    SELECT run_no, 'index_members', security_id, NULL, NULL
    FROM weight_rows JOIN snapshot_days USING (trade_date) JOIN runs USING (run_no)
    WHERE landed_on <= landed_by
    UNION ALL
    SELECT r.run_no, 'daily_bars', security_id, trade_date, NULL
    FROM runs r JOIN resumed_bars b ON b.run_no <= r.run_no
    UNION ALL
    SELECT 1, 'financials', security_id, published_on, NULL FROM run_financials WHERE run_no = 1
    UNION ALL
    SELECT 2, 'financials', security_id, published_on, NULL FROM refreshed_financials
    UNION ALL
    SELECT r.run_no, 'forecasts', security_id, published_on, NULL
    FROM runs r JOIN resumed_forecasts f ON f.run_no <= r.run_no),
expected AS (
    SELECT run_no, unnest(['exchanges', 'trading_days', 'securities', 'indices', 'index_members',
                           'daily_bars', 'financials', 'forecasts']) AS table_name
    FROM runs)
SELECT run_no, table_name, count(kept.run_no) AS row_count,
       CASE WHEN table_name NOT IN ('exchanges', 'trading_days', 'indices')
            THEN count(DISTINCT security_id) END AS security_count,
       max(day) AS last_date,
       CASE WHEN table_name = 'securities' THEN count(pb_rate) END AS scored
FROM expected LEFT JOIN kept USING (run_no, table_name)
GROUP BY run_no, table_name
