-- The ratios last stored for each security and day.
-- uses: history
SELECT DISTINCT ON (security_id, trade_date) * FROM history ORDER BY bar_id DESC
