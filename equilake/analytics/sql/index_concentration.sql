-- uses: member_shares
SELECT index_id, trade_date, count(*) AS member_count, sum(weight) AS weight_total,
       first(security_id ORDER BY weight DESC, security_id) AS largest_id,
       max(share) AS largest_share, list_sum(max(share, 10)) AS ten_largest_share,
       1 / sum(share * share) AS effective_members
FROM member_shares GROUP BY index_id, trade_date
