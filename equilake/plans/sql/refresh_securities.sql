-- uses: listings, run_listings, run_scores
SELECT n.* EXCLUDE (last_day), s.* EXCLUDE (run_no, security_id, row_count),
       CASE WHEN o.security_id IS NULL THEN 'inserted'
            WHEN n.exchange_id IS DISTINCT FROM o.exchange_id OR n.symbol IS DISTINCT FROM o.symbol
              OR n.name IS DISTINCT FROM o.name OR n.listed_on IS DISTINCT FROM o.listed_on
              OR n.delisted_on IS DISTINCT FROM o.delisted_on THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM listings n
LEFT JOIN run_listings o ON o.security_id = n.security_id AND o.run_no = 1
LEFT JOIN run_scores s ON s.security_id = o.security_id AND s.run_no = 1
