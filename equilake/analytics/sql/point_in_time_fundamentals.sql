-- uses: quotes, statement_rows
WITH known AS (
    SELECT DISTINCT ON (s.security_id, trade_date, feed) trade_date, s.*
    FROM quotes q JOIN statement_rows s ON s.security_id = q.security_id AND ann_date < trade_date
    ORDER BY end_date DESC, ann_date DESC, s.src_seq DESC)
SELECT security_id, trade_date, b.end_date AS balance_end, b.net_assets,
       i.end_date AS income_end, i.revenue, i.net_profit,
       c.end_date AS cash_end, c.operating_cash_flow
FROM quotes
LEFT JOIN (SELECT * FROM known WHERE feed = 'balancesheet') b USING (security_id, trade_date)
LEFT JOIN (SELECT * FROM known WHERE feed = 'income') i USING (security_id, trade_date)
LEFT JOIN (SELECT * FROM known WHERE feed = 'cashflow') c USING (security_id, trade_date)
