-- uses: prices
WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY security_id ORDER BY trade_date) AS peak,
           1 - price / peak AS drawdown
    FROM prices),
worst AS (
    SELECT DISTINCT ON (security_id)
           security_id, drawdown, peak, CASE WHEN drawdown > 0 THEN trade_date END AS trough_date
    FROM falls ORDER BY drawdown DESC, trade_date)
SELECT security_id, drawdown AS max_drawdown,
       (SELECT min(trade_date) FROM prices p
        WHERE p.security_id = w.security_id AND trade_date < trough_date AND price = peak)
           AS peak_date,
       trough_date,
       (SELECT min(trade_date) FROM prices p
        WHERE p.security_id = w.security_id AND trade_date > trough_date AND price >= peak)
           AS recovery_date,
       (SELECT arg_max(f.drawdown, trade_date) FROM falls f WHERE f.security_id = w.security_id)
           AS current_drawdown
FROM worst w
