-- The indices that stand for an industry.
SELECT DISTINCT replace(ts_code, '.', '-') AS index_id FROM index_basic WHERE market = 'SW'
