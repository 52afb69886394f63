-- Each security's last priced day of a month, with the return to that of the next month.
-- uses: prices
WITH ends AS (
    SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM prices
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY security_id, month_start))
SELECT e.*, n.price / e.price - 1 AS forward_return
FROM ends e
LEFT JOIN ends n ON n.security_id = e.security_id
                AND n.month_start = e.month_start + INTERVAL 1 MONTH
