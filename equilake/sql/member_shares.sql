-- Positive, finite weights, each with its share of the snapshot.
-- uses: weights
SELECT *, weight / sum(weight) OVER (PARTITION BY index_id, trade_date) AS share
FROM weights WHERE weight > 0 AND isfinite(weight)
