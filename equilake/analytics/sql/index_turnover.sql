-- uses: member_shares
WITH steps AS (
    SELECT index_id, trade_date,
           lag(trade_date) OVER (PARTITION BY index_id ORDER BY trade_date) AS previous_date
    FROM (SELECT DISTINCT index_id, trade_date FROM member_shares)
    QUALIFY previous_date IS NOT NULL),
later AS (SELECT * FROM steps JOIN member_shares USING (index_id, trade_date)),
earlier AS (
    SELECT s.*, security_id, share
    FROM steps s JOIN member_shares m ON m.index_id = s.index_id AND m.trade_date = previous_date)
SELECT index_id, trade_date, previous_date,
       count(*) FILTER (e.share IS NULL) AS added_count,
       count(*) FILTER (l.share IS NULL) AS removed_count,
       sum(abs(coalesce(l.share, 0) - coalesce(e.share, 0))) / 2 AS turnover
FROM later l FULL JOIN earlier e USING (index_id, trade_date, previous_date, security_id)
GROUP BY index_id, trade_date, previous_date
