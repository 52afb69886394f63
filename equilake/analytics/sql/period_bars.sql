-- uses: quotes
SELECT security_id, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
       max(trade_date) AS last_date, count(*)::INT AS day_count,
       first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) AS close,
       sum(vol * 100) FILTER (isfinite(vol)) AS volume,
       sum(amount * 1000) FILTER (isfinite(amount)) AS amount
FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM quotes
      WHERE least(open, close, high, low) > 0
        AND isfinite(open) AND isfinite(close) AND isfinite(high) AND isfinite(low))
GROUP BY security_id, period_kind, period_start
