-- uses: latest_members
SELECT a.index_id AS index_a, b.index_id AS index_b, a.size AS size_a, b.size AS size_b,
       count(*) AS shared_count, count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) / least(a.size, b.size) AS containment
FROM latest_members a JOIN latest_members b USING (security_id)
WHERE a.index_id < b.index_id
GROUP BY a.index_id, b.index_id, a.size, b.size
