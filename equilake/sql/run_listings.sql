-- The security master as each run loads it, with the last day it loads rows for.
-- uses: runs
SELECT run_no, landed_by, replace(ts_code, '.', '-') AS security_id, exchange AS exchange_id,
       symbol, name, feed_date(list_date) AS listed_on, feed_date(delist_date) AS delisted_on,
       coalesce(delisted_on - 1, as_of) AS last_day
FROM stock_basic JOIN runs ON landed_on <= landed_by
WHERE list_status IN ('L', 'P', 'D') AND ts_code IS NOT NULL
  AND (list_date IS NULL) = (listed_on IS NULL) AND (delist_date IS NULL) = (delisted_on IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY run_no, security_id ORDER BY strpos('DPL', list_status), src_seq DESC) = 1
