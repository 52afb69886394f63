-- uses: open_days
WITH first_run AS (SELECT * FROM open_days WHERE landed_on <= DATE '2024-03-18')
SELECT exchange_id, trade_date, 1 AS run_no FROM first_run
UNION ALL
SELECT exchange_id, trade_date, 2 FROM open_days d
WHERE trade_date > (SELECT coalesce(max(f.trade_date), DATE '0001-01-01') FROM first_run f
                    WHERE f.exchange_id = d.exchange_id)
