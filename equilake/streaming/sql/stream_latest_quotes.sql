-- uses: quotes
SELECT security_id, min(trade_date) OVER own AS first_date, trade_date AS last_date,
       trade_date + 1 AS resume_from, src_seq, close, vol * 100 AS volume
FROM quotes
WINDOW own AS (PARTITION BY security_id)
QUALIFY trade_date = max(trade_date) OVER own
