-- uses: quote_rows
SELECT security_id, trade_date, open, close, high, low, vol * 100 AS volume, amount * 1000 AS amount
FROM quote_rows
