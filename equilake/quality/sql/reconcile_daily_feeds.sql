-- uses: quotes, factors, shares, flows
SELECT security_id, count(q.src_seq) AS quote_days,
       count(q.src_seq) FILTER (f.src_seq IS NOT NULL AND s.src_seq IS NOT NULL) AS bar_days,
       count(q.src_seq) FILTER (f.src_seq IS NULL) AS no_factor_days,
       count(q.src_seq) FILTER (s.src_seq IS NULL) AS no_shares_days,
       count(q.src_seq) FILTER (m.src_seq IS NULL) AS no_flow_days,
       count(*) FILTER (q.src_seq IS NULL) AS no_quote_days,
       max(q.trade_date) AS last_quote_date,
       max(q.trade_date) FILTER (f.src_seq IS NOT NULL AND s.src_seq IS NOT NULL) AS last_bar_date
FROM quotes q
FULL JOIN factors f USING (security_id, trade_date)
FULL JOIN shares s USING (security_id, trade_date)
FULL JOIN flows m USING (security_id, trade_date)
GROUP BY security_id
