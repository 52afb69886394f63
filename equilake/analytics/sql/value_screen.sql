-- uses: listings, run_scores, financials
WITH latest AS (
    SELECT DISTINCT ON (security_id) * FROM financials WHERE status = 'A'
    ORDER BY fiscal_year DESC, fiscal_period DESC)
SELECT row_number() OVER (ORDER BY pb_rank, pb_rate, security_id)::INT AS place,
       security_id, name, pb_rank, pb_rate, fiscal_year, fiscal_period, net_profit
FROM listings JOIN run_scores USING (security_id) JOIN latest USING (security_id)
WHERE run_no = 2 AND pb_rate > 0 AND net_profit > 0
  AND (delisted_on IS NULL OR delisted_on > DATE '2025-03-17')
QUALIFY place <= 100
