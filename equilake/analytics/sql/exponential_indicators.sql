-- uses: prices
WITH RECURSIVE smoothed AS (
    SELECT security_id, trade_date, day_no, price AS ema_12, price AS ema_26,
           0::DOUBLE AS macd_signal, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss
    FROM prices WHERE day_no = 1
    UNION ALL
    SELECT security_id, trade_date, day_no, fast, slow,
           macd_signal + 2 / 10 * (fast - slow - macd_signal),
           coalesce(gain + (rise - gain) / 14, rise), coalesce(loss + (fall - loss) / 14, fall)
    FROM (SELECT p.security_id, p.trade_date, p.day_no, macd_signal, gain, loss,
                 ema_12 + 2 / 13 * (price - ema_12) AS fast,
                 ema_26 + 2 / 27 * (price - ema_26) AS slow,
                 greatest(price - previous_price, 0) AS rise,
                 greatest(previous_price - price, 0) AS fall
          FROM smoothed s
          JOIN prices p ON p.security_id = s.security_id AND p.day_no = s.day_no + 1))
SELECT security_id, trade_date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal,
       100 * gain / nullif(gain + loss, 0) AS rsi
FROM smoothed
