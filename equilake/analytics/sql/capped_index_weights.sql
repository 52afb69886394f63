-- The heaviest member that stays under the cap, when all heavier ones are capped, sets the scale.
-- uses: member_shares
WITH trials AS (
    SELECT *, 100 * share AS weight_pct,
           count(*) OVER (PARTITION BY index_id, trade_date) AS size,
           row_number() OVER heaviest AS place,
           (100 - 10 * (place - 1))
               / sum(100 * share) OVER (heaviest ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
               AS scale
    FROM member_shares
    WINDOW heaviest AS (PARTITION BY index_id, trade_date ORDER BY weight DESC, security_id))
SELECT index_id, trade_date, security_id, weight_pct,
       CASE WHEN size <= 10 THEN 100 / size
            ELSE least(10, weight_pct * arg_min(scale, place) FILTER (scale * weight_pct <= 10)
                                            OVER (PARTITION BY index_id, trade_date)) END
           AS capped_pct
FROM trials
