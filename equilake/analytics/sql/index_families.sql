-- uses: latest_members
WITH RECURSIVE links AS (
    SELECT a.index_id, b.index_id AS kin, a.size
    FROM latest_members a JOIN latest_members b USING (security_id)
    GROUP BY a.index_id, b.index_id, a.size, b.size
    HAVING count(*) * 100 >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.index_id, l.kin, r.size FROM reached r JOIN links l ON l.index_id = r.kin)
SELECT index_id, min(kin) AS family_id, count(*) AS family_size, size AS member_count
FROM reached GROUP BY index_id, size
