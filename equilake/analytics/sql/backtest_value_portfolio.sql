-- uses: prices, ratios
WITH days AS (
    SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS signal_date,
           min(trade_date) OVER (PARTITION BY date_trunc('month', trade_date)) AS bought_on
    FROM (SELECT DISTINCT trade_date FROM prices)),
months AS (
    SELECT bought_on, signal_date, lead(bought_on) OVER (ORDER BY bought_on) AS sold_on
    FROM days WHERE trade_date = bought_on),
pb AS (SELECT * FROM ratios WHERE metric = 'pb'),
last_rows AS (
    SELECT DISTINCT ON (security_id, trade_date) * FROM pb JOIN months ON trade_date = signal_date
    ORDER BY bar_id DESC),
cheap AS (
    SELECT security_id, bought_on FROM last_rows l JOIN pb h USING (security_id)
    WHERE h.trade_date <= l.trade_date
    GROUP BY security_id, bought_on, l.value
    HAVING nullif(arg_max(h.value, (h.trade_date, h.bar_id))
                  / quantile_disc(h.value, 0.5) FILTER (h.value > 0), 'nan') > 0
       AND count(h.value) FILTER (h.value < l.value OR l.value IS NULL)
           / greatest(count(*) - 1, 1) <= 0.2),
offered AS (SELECT security_id, bought_on, price FROM prices JOIN months ON trade_date = bought_on),
holdings AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY book, bought_on) AS share FROM (
        SELECT 'market' AS book, * FROM offered
        UNION ALL SELECT 'own', * FROM offered SEMI JOIN cheap USING (security_id, bought_on))),
held_days AS (
    SELECT h.*, sold_on, d.trade_date FROM holdings h JOIN months USING (bought_on)
    JOIN days d ON d.trade_date BETWEEN h.bought_on AND coalesce(sold_on, DATE '9999-12-31')),
valued AS (
    SELECT h.*, share * p.price / h.price AS worth FROM held_days h
    ASOF JOIN prices p ON p.security_id = h.security_id AND h.trade_date >= p.trade_date),
grown AS (
    SELECT book, bought_on, sold_on, trade_date, count(*) AS held, sum(worth) AS growth
    FROM valued GROUP BY ALL),
changes AS (
    SELECT security_id, bought_on AS trade_date, share FROM holdings WHERE book = 'own'
    UNION ALL
    SELECT security_id, trade_date, -worth / sum(worth) OVER (PARTITION BY trade_date)
    FROM valued WHERE book = 'own' AND trade_date = sold_on),
trades AS (
    SELECT trade_date, sum(net) AS traded
    FROM (SELECT trade_date, abs(sum(share)) AS net FROM changes GROUP BY trade_date, security_id)
    GROUP BY trade_date)
SELECT d.trade_date,
       coalesce(max(held) FILTER (book = 'own' AND g.bought_on = d.bought_on), 0) AS holding_count,
       coalesce(product(growth) FILTER (book = 'own'), 1) AS portfolio_value,
       coalesce(max(traded), 0) AS traded_share,
       product(growth) FILTER (book = 'market') AS benchmark_value
FROM days d
JOIN grown g ON g.bought_on <= d.bought_on
            AND g.trade_date = if(g.bought_on = d.bought_on, d.trade_date, g.sold_on)
LEFT JOIN trades t ON t.trade_date = d.trade_date
GROUP BY d.trade_date
