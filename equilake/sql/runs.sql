-- The two runs of a replay, and the last landing day that each sees.
SELECT * FROM (VALUES
    (1, DATE '2024-03-18', DATE '2024-03-18'),
    (2, DATE '2025-03-17', DATE '9999-12-31')
) AS runs(run_no, as_of, landed_by)
