-- uses: run_scores
SELECT security_id, pb_rank AS pb, ps_rank AS ps, pe_rank AS pe, pcf_rank AS pcf
FROM run_scores WHERE run_no = 2
