-- The winning version of each preliminary report, from all landed rows.
-- uses: express_rows
SELECT DISTINCT ON (security_id, end_date) * FROM express_rows
ORDER BY is_audit DESC NULLS FIRST, src_seq DESC
