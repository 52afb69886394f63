WITH texts(table_name, column_name, written) AS (
    SELECT 'trade_cal', 'cal_date', list(cal_date) FROM trade_cal
    UNION ALL SELECT 'stock_basic', 'list_date', list(list_date) FROM stock_basic
    UNION ALL SELECT 'stock_basic', 'delist_date', list(delist_date) FROM stock_basic
    UNION ALL SELECT 'index_weight', 'trade_date', list(trade_date) FROM index_weight
    UNION ALL SELECT 'daily', 'trade_date', list(trade_date) FROM daily
    UNION ALL SELECT 'adj_factor', 'trade_date', list(trade_date) FROM adj_factor
    UNION ALL SELECT 'daily_basic', 'trade_date', list(trade_date) FROM daily_basic
    UNION ALL SELECT 'moneyflow', 'trade_date', list(trade_date) FROM moneyflow
    UNION ALL SELECT 'fin_statements', 'ann_date', list(ann_date) FROM fin_statements
    UNION ALL SELECT 'fin_statements', 'end_date', list(end_date) FROM fin_statements
    UNION ALL SELECT 'express', 'ann_date', list(ann_date) FROM express
    UNION ALL SELECT 'express', 'end_date', list(end_date) FROM express
    UNION ALL SELECT 'forecast', 'ann_date', list(ann_date) FROM forecast
    UNION ALL SELECT 'forecast', 'end_date', list(end_date) FROM forecast),
parsed AS (
    SELECT *, feed_date(text) AS day, true AS is_row
    FROM (SELECT table_name, column_name, unnest(written) AS text FROM texts))
SELECT table_name, column_name, count(day) AS valid_count,
       count(text) FILTER (day IS NULL) AS malformed_count,
       count(is_row) FILTER (text IS NULL) AS null_count,
       min(day) AS first_date, max(day) AS last_date
FROM texts LEFT JOIN parsed USING (table_name, column_name)
GROUP BY table_name, column_name
