-- uses: quotes, shares
SELECT trade_date,
       row_number() OVER (PARTITION BY trade_date ORDER BY vol / float_share DESC, security_id)::INT
           AS place,
       security_id, vol / float_share AS turnover_pct,
       vol * 100 AS volume, float_share * 10000 AS float_shares
FROM quotes JOIN shares USING (security_id, trade_date)
WHERE vol > 0 AND isfinite(vol) AND float_share > 0 AND isfinite(float_share)
QUALIFY place <= 20
