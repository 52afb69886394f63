-- uses: weights
SELECT index_id, security_id, trade_date AS snapshot_date, weight FROM weights
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY index_id)
