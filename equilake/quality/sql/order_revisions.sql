-- uses: statement_rows, express_rows, forecast_rows
WITH versions AS (
    SELECT feed, src_seq, security_id, end_date, row_number() OVER (
        PARTITION BY feed, security_id, end_date ORDER BY update_flag NULLS LAST, src_seq) AS number
    FROM statement_rows
    UNION ALL
    SELECT 'express', src_seq, security_id, end_date, row_number() OVER (
        PARTITION BY security_id, end_date ORDER BY is_audit NULLS LAST, src_seq)
    FROM express_rows
    UNION ALL
    SELECT 'forecast', src_seq, security_id, end_date, row_number() OVER (
        PARTITION BY security_id, end_date ORDER BY ann_date, src_seq)
    FROM forecast_rows)
SELECT feed, src_seq, security_id, end_date,
       row_number() OVER (PARTITION BY feed, security_id ORDER BY end_date, number)::INT
           AS sort_position,
       number::INT AS version_no,
       count(*) OVER (PARTITION BY feed, security_id, end_date)::INT AS version_count,
       version_no = version_count AS is_winner
FROM versions
