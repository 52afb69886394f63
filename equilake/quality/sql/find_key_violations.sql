WITH keyed(table_name, index_code, code, trade_date, delivery) AS (
    SELECT 'index_weight', index_code, con_code, trade_date, src_seq FROM index_weight
    UNION ALL SELECT 'daily', NULL, ts_code, trade_date, src_seq FROM daily
    UNION ALL SELECT 'adj_factor', NULL, ts_code, trade_date, src_seq FROM adj_factor
    UNION ALL SELECT 'daily_basic', NULL, ts_code, trade_date, src_seq FROM daily_basic
    UNION ALL SELECT 'moneyflow', NULL, ts_code, trade_date, src_seq FROM moneyflow
    UNION ALL
    SELECT 'valuation_history', NULL, security_id, replace(trade_date::VARCHAR, '-', ''), bar_id
    FROM valuation_history)
SELECT table_name, index_code, code, trade_date,
       CASE WHEN code IS NULL OR trade_date IS NULL
              OR (table_name = 'index_weight' AND index_code IS NULL) THEN 'null_key'
            WHEN count(*) > 1 THEN 'repeated_key' END AS problem,
       count(*) AS row_count, count(DISTINCT delivery) AS delivery_count
FROM keyed
GROUP BY table_name, index_code, code, trade_date
HAVING problem IS NOT NULL
