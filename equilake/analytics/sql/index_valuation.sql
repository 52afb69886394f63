-- uses: member_shares, valuations
WITH rolled AS (
    SELECT index_id, trade_date, metric, count(*) AS member_count,
           sum(weight) / sum(weight / value) AS index_ratio, sum(share) AS weight_covered
    FROM member_shares
    JOIN (SELECT * FROM valuations UNPIVOT (value FOR metric IN (pb, ps, pe, pcf)))
        USING (security_id, trade_date)
    WHERE value > 0 AND isfinite(value)
    GROUP BY index_id, trade_date, metric)
SELECT *, index_ratio / quantile_disc(index_ratio, 0.5) OVER (PARTITION BY index_id, metric) AS rate
FROM rolled
