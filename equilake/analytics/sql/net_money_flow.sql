-- uses: flows
WITH nets AS (
    SELECT security_id, trade_date,
           CASE WHEN isfinite(buy_sm_vol) AND isfinite(sell_sm_vol)
                THEN (buy_sm_vol - sell_sm_vol) * 100 END AS net_small,
           CASE WHEN isfinite(buy_md_vol) AND isfinite(sell_md_vol)
                THEN (buy_md_vol - sell_md_vol) * 100 END AS net_medium,
           CASE WHEN isfinite(buy_lg_vol) AND isfinite(sell_lg_vol)
                THEN (buy_lg_vol - sell_lg_vol) * 100 END AS net_large,
           CASE WHEN isfinite(buy_elg_vol) AND isfinite(sell_elg_vol)
                THEN (buy_elg_vol - sell_elg_vol) * 100 END AS net_xlarge,
           net_large + net_xlarge AS net_main
    FROM flows),
broken AS (
    SELECT *, sum(net_main) OVER (by_day ROWS 19 PRECEDING) AS net_main_20,
           count(*) FILTER (net_main IS NULL OR net_main <= 0) OVER by_day AS breaks
    FROM nets WINDOW by_day AS (PARTITION BY security_id ORDER BY trade_date))
SELECT * EXCLUDE (breaks),
       count(*) FILTER (net_main > 0)
           OVER (PARTITION BY security_id, breaks ORDER BY trade_date)::INT AS buying_streak
FROM broken
