-- uses: weights, flows, quotes
WITH nets AS (
    SELECT security_id, trade_date AS day,
           (buy_lg_vol + buy_elg_vol - sell_lg_vol - sell_elg_vol) * 100 * close AS net
    FROM flows JOIN quotes USING (security_id, trade_date)
    WHERE close > 0 AND isfinite(close) AND isfinite(buy_lg_vol) AND isfinite(buy_elg_vol)
      AND isfinite(sell_lg_vol) AND isfinite(sell_elg_vol)),
in_force AS (
    SELECT index_id, day, max(trade_date) AS trade_date
    FROM (SELECT DISTINCT index_id, trade_date FROM weights)
    JOIN (SELECT DISTINCT day FROM nets) ON trade_date <= day
    GROUP BY index_id, day)
SELECT index_id, day AS trade_date, count(*) AS member_count,
       count(*) FILTER (net > 0) AS inflow_count, sum(net) AS net_amount
FROM in_force JOIN weights USING (index_id, trade_date) JOIN nets USING (security_id, day)
GROUP BY index_id, day
