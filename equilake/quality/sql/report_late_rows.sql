-- uses: quote_rows, factor_rows, share_rows, flow_rows
WITH arrivals AS (
    SELECT 'daily' AS feed, src_seq, security_id, trade_date, landed_on FROM quote_rows
    UNION SELECT 'adj_factor', src_seq, security_id, trade_date, landed_on FROM factor_rows
    UNION SELECT 'daily_basic', src_seq, security_id, trade_date, landed_on FROM share_rows
    UNION SELECT 'moneyflow', src_seq, security_id, trade_date, landed_on FROM flow_rows)
SELECT r.feed, r.src_seq, r.security_id, r.trade_date, max(e.trade_date) AS mark_date,
       if(bool_or(e.trade_date = r.trade_date), 'resent', 'late') AS kind,
       (r.landed_on - r.trade_date)::INT AS days_late
FROM arrivals r
JOIN arrivals e ON e.feed = r.feed AND e.security_id = r.security_id
               AND e.landed_on < r.landed_on AND e.trade_date >= r.trade_date
GROUP BY r.feed, r.src_seq, r.security_id, r.trade_date, r.landed_on
