-- uses: history_ranks
SELECT bar_id, pb, ps, pe, pcf FROM history_ranks
