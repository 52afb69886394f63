WITH texts(table_name, src_seq, column_name, max_chars, full_text) AS (
    SELECT 'stock_basic', src_seq, 'ts_code', 16, ts_code FROM stock_basic
    UNION ALL SELECT 'stock_basic', src_seq, 'exchange', 4, exchange FROM stock_basic
    UNION ALL SELECT 'stock_basic', src_seq, 'symbol', 6, symbol FROM stock_basic
    UNION ALL SELECT 'stock_basic', src_seq, 'name', 16, name FROM stock_basic
    UNION ALL SELECT 'index_basic', src_seq, 'ts_code', 32, ts_code FROM index_basic
    UNION ALL SELECT 'index_basic', src_seq, 'name', 64, name FROM index_basic
    UNION ALL SELECT 'index_weight', src_seq, 'index_code', 16, index_code FROM index_weight
    UNION ALL SELECT 'index_weight', src_seq, 'con_code', 16, con_code FROM index_weight
    UNION ALL SELECT 'forecast', src_seq, 'change_reason', 1024, change_reason FROM forecast)
SELECT DISTINCT table_name, src_seq, column_name, length(full_text)::INT AS char_count,
       max_chars, full_text
FROM texts WHERE char_count > max_chars
