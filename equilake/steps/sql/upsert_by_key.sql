WITH entries AS (
    SELECT *, list_position(['MSCI', 'CSI', 'SSE', 'SZSE', 'CICC', 'SW', 'OTH'], market) AS place
    FROM index_basic)
SELECT DISTINCT ON (index_id) replace(ts_code, '.', '-') AS index_id, name, 'X' AS kind
FROM entries WHERE ts_code IS NOT NULL AND place IS NOT NULL
ORDER BY landed_on > DATE '2024-03-18' DESC, place DESC, src_seq DESC
