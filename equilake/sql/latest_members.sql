-- The members of each index's own latest snapshot.
-- uses: weights
SELECT index_id, security_id, count(*) OVER (PARTITION BY index_id) AS size
FROM weights w
WHERE trade_date = (SELECT max(trade_date) FROM weights o WHERE o.index_id = w.index_id)
