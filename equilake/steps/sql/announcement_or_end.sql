-- uses: express_rows
SELECT end_date, ann_date, count(*) AS row_count, ifnull(ann_date, end_date) AS published_on
FROM express_rows GROUP BY ALL
