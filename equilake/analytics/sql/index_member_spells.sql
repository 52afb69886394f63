-- uses: weights
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY index_id ORDER BY trade_date)
            - row_number() OVER (PARTITION BY index_id, security_id ORDER BY trade_date) AS spell
    FROM weights),
spells AS (
    SELECT index_id, security_id, min(trade_date) AS first_date, max(trade_date) AS last_date,
           count(*)::INT AS snapshot_count,
           nullif(last(weight ORDER BY trade_date), 'NaN') AS last_weight
    FROM numbered GROUP BY index_id, security_id, spell)
SELECT s.index_id, security_id, first_date, last_date, trade_date AS left_on,
       snapshot_count, last_weight
FROM spells s
ASOF LEFT JOIN (SELECT DISTINCT index_id, trade_date FROM weights) n
    ON n.index_id = s.index_id AND last_date < trade_date
