-- uses: history_ranks
SELECT DISTINCT ON (security_id) security_id, pb, ps, pe, pcf
FROM history_ranks ORDER BY trade_date DESC, bar_id DESC
