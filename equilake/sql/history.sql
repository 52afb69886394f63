-- Usable valuation rows, repeated days included.
SELECT bar_id, security_id, trade_date, nullif(pb, 'NaN') AS pb, nullif(ps, 'NaN') AS ps,
       nullif(pe, 'NaN') AS pe, nullif(pcf, 'NaN') AS pcf
FROM valuation_history WHERE security_id IS NOT NULL AND trade_date IS NOT NULL
