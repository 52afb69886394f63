-- The index catalogue, from all landed rows.
SELECT replace(ts_code, '.', '-') AS index_id, name, 'X' AS kind
FROM index_basic
JOIN (VALUES ('MSCI', 1), ('CSI', 2), ('SSE', 3), ('SZSE', 4), ('CICC', 5), ('SW', 6), ('OTH', 7))
    AS markets(market, place) USING (market)
WHERE ts_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY index_id ORDER BY place DESC, src_seq DESC) = 1
