WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY replace(ts_code, '.', '-')) AS copies FROM stock_basic),
problems AS (
    SELECT replace(ts_code, '.', '-') AS security_id, unnest([
        CASE WHEN ts_code IS NULL THEN 'null_key' WHEN copies > 1 THEN 'repeated_key' END,
        CASE WHEN length(ts_code) > 16 THEN 'security_id_too_long' END,
        CASE WHEN length(exchange) > 4 THEN 'exchange_id_too_long' END,
        CASE WHEN length(symbol) > 6 THEN 'symbol_too_long' END,
        CASE WHEN length(name) > 16 THEN 'name_too_long' END]) AS problem
    FROM entries)
SELECT *, count(*) AS row_count FROM problems WHERE problem IS NOT NULL GROUP BY ALL
