-- The fiscal period of each month.
SELECT unnest(range(1, 13)) AS month_no,
       unnest([1, 1, 1, 2, 2, 2, 2, 3, 3, 3, 3, 4]) AS fiscal_period
