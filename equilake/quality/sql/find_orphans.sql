-- uses: listings, catalogue
WITH pointers(table_name, column_name, parent, code) AS (
    SELECT 'stock_basic', 'exchange', 'exchange', exchange FROM stock_basic
    UNION ALL SELECT 'trade_cal', 'exchange', 'exchange', exchange FROM trade_cal
    UNION ALL SELECT 'daily', 'ts_code', 'security', ts_code FROM daily
    UNION ALL SELECT 'fin_statements', 'ts_code', 'security', ts_code FROM fin_statements
    UNION ALL SELECT 'forecast', 'ts_code', 'security', ts_code FROM forecast
    UNION ALL SELECT 'index_weight', 'con_code', 'security', con_code FROM index_weight
    UNION ALL SELECT 'index_weight', 'index_code', 'index', index_code FROM index_weight),
known(parent, missing_id) AS (
    SELECT 'exchange', unnest(['SSE', 'SZSE'])
    UNION ALL SELECT 'security', security_id FROM listings
    UNION ALL SELECT 'index', index_id FROM catalogue)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (SELECT *, if(parent = 'exchange', code, replace(code, '.', '-')) AS missing_id FROM pointers)
ANTI JOIN known USING (parent, missing_id)
WHERE code IS NOT NULL
GROUP BY ALL
