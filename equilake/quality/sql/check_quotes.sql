-- uses: quotes
WITH complete AS (
    SELECT * FROM quotes
    WHERE isfinite(open) AND isfinite(close) AND isfinite(high) AND isfinite(low)
      AND isfinite(vol) AND isfinite(amount))
SELECT security_id, trade_date, 'missing_value' AS problem
FROM quotes ANTI JOIN complete USING (security_id, trade_date)
UNION ALL
SELECT security_id, trade_date, 'price_not_positive' FROM complete
WHERE open <= 0 OR close <= 0 OR high <= 0 OR low <= 0
UNION ALL
SELECT security_id, trade_date, 'outside_range' FROM complete
WHERE open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high
UNION ALL
SELECT security_id, trade_date, 'negative_size' FROM complete WHERE vol < 0 OR amount < 0
UNION ALL
SELECT security_id, trade_date, 'amount_mismatch' FROM complete
WHERE vol > 0 AND close > 0 AND amount * 10 / vol NOT BETWEEN close / 2 AND close * 2
