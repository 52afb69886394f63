-- The winning version of each statement, from all landed rows.
-- uses: statement_rows
SELECT DISTINCT ON (security_id, feed, end_date) * FROM statement_rows
ORDER BY update_flag DESC NULLS FIRST, src_seq DESC
