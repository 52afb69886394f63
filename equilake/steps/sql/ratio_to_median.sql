-- uses: run_scores
SELECT security_id, pb_rate AS pb, ps_rate AS ps, pe_rate AS pe, pcf_rate AS pcf
FROM run_scores WHERE run_no = 2
