-- uses: governance_apply
SELECT
    role,
    email AS masked_email,
    risk_segment,
    count(*) AS customer_count,
    count(DISTINCT ssn) AS distinct_ssn_count,
    sum(total_txn_amount)::DECIMAL(33, 2) AS total_txn_amount
FROM governance_apply
WHERE role IN ('analysts', 'fraud_investigators')
GROUP BY ALL
