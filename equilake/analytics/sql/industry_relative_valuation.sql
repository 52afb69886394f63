-- uses: industries, weights, valuations
WITH snapshots AS (
    SELECT index_id, trade_date,
           lead(trade_date) OVER (PARTITION BY index_id ORDER BY trade_date) AS replaced_on
    FROM weights JOIN industries USING (index_id) GROUP BY index_id, trade_date)
SELECT index_id, v.trade_date, security_id, pb,
       quantile_disc(pb, 0.5) OVER peers AS industry_pb, pb / industry_pb AS relative_pb,
       percent_rank() OVER (peers ORDER BY pb) AS peer_rank, count(*) OVER peers::INT AS peer_count
FROM snapshots s JOIN weights USING (index_id, trade_date) JOIN valuations v USING (security_id)
WHERE v.trade_date >= s.trade_date AND (replaced_on IS NULL OR v.trade_date < replaced_on)
  AND pb > 0 AND isfinite(pb)
WINDOW peers AS (PARTITION BY index_id, v.trade_date)
