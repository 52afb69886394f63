-- uses: prices
WITH scaled AS (
    SELECT *, adj_factor / arg_max(adj_factor, trade_date) OVER (PARTITION BY security_id) AS scale
    FROM prices)
SELECT security_id, trade_date, price AS back_close,
       CASE WHEN open > 0 AND isfinite(open) THEN open * scale END AS forward_open,
       CASE WHEN high > 0 AND isfinite(high) THEN high * scale END AS forward_high,
       CASE WHEN low > 0 AND isfinite(low) THEN low * scale END AS forward_low,
       close * scale AS forward_close, daily_return
FROM scaled
