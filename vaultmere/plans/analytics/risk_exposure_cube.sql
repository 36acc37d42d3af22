-- uses: owned_transactions
SELECT
    grouping(risk_segment, account_type, channel)::INTEGER AS rollup_level,
    risk_segment, account_type, channel,
    count(*) AS txn_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(amount)::DECIMAL(23, 2) AS total_amount,
    sum(if(is_flagged, amount, 0))::DECIMAL(23, 2) AS flagged_amount
FROM owned_transactions
GROUP BY CUBE (risk_segment, account_type, channel)
HAVING txn_count > 0
