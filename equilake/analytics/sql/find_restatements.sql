-- uses: statement_rows
WITH figures AS (
    SELECT * FROM statement_rows
    UNPIVOT (value FOR measure IN (net_assets, revenue, net_profit, operating_cash_flow))
    WHERE isfinite(value) AND feed = CASE measure WHEN 'net_assets' THEN 'balancesheet'
                                                  WHEN 'operating_cash_flow' THEN 'cashflow'
                                                  ELSE 'income' END)
SELECT security_id, end_date, measure,
       first(ann_date ORDER BY ann_date, src_seq) AS original_on,
       last(ann_date ORDER BY ann_date, src_seq) AS restated_on,
       first(value ORDER BY ann_date, src_seq) AS original_value,
       last(value ORDER BY ann_date, src_seq) AS restated_value,
       (restated_value - original_value) / abs(nullif(original_value, 0)) AS relative_change,
       count(*)::INT AS version_count
FROM figures WHERE ann_date IS NOT NULL
GROUP BY security_id, end_date, measure
HAVING restated_value <> original_value
