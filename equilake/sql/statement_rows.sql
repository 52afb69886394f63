-- Usable versions of the statements.
SELECT src_seq, landed_on, feed, replace(ts_code, '.', '-') AS security_id, update_flag,
       feed_date(s.ann_date) AS ann_date, feed_date(s.end_date) AS end_date,
       nullif(total_hldr_eqy_exc_min_int, 'NaN') AS net_assets, nullif(revenue, 'NaN') AS revenue,
       nullif(n_income_attr_p, 'NaN') AS net_profit,
       nullif(n_cashflow_act, 'NaN') AS operating_cash_flow
FROM fin_statements s
WHERE ts_code IS NOT NULL AND feed_date(s.end_date) IS NOT NULL
  AND (s.ann_date IS NULL OR feed_date(s.ann_date) IS NOT NULL)
