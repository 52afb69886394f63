-- The percent rank of every ratio within its security's history.
-- uses: history
SELECT bar_id, security_id, trade_date,
       percent_rank() OVER (PARTITION BY security_id ORDER BY h.pb NULLS LAST) AS pb,
       percent_rank() OVER (PARTITION BY security_id ORDER BY h.ps NULLS LAST) AS ps,
       percent_rank() OVER (PARTITION BY security_id ORDER BY h.pe NULLS LAST) AS pe,
       percent_rank() OVER (PARTITION BY security_id ORDER BY h.pcf NULLS LAST) AS pcf
FROM history h
