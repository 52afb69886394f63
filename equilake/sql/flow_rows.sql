-- Usable money-flow rows, repeats included, with their volumes in shares too.
SELECT replace(ts_code, '.', '-') AS security_id, * REPLACE (feed_date(d.trade_date) AS trade_date),
       nullif(buy_sm_vol, 'NaN') * 100 AS buy_small,
       nullif(sell_sm_vol, 'NaN') * 100 AS sell_small,
       nullif(buy_md_vol, 'NaN') * 100 AS buy_medium,
       nullif(sell_md_vol, 'NaN') * 100 AS sell_medium,
       nullif(buy_lg_vol, 'NaN') * 100 AS buy_large,
       nullif(sell_lg_vol, 'NaN') * 100 AS sell_large,
       nullif(buy_elg_vol, 'NaN') * 100 AS buy_xlarge,
       nullif(sell_elg_vol, 'NaN') * 100 AS sell_xlarge
FROM moneyflow d WHERE ts_code IS NOT NULL AND feed_date(d.trade_date) IS NOT NULL
