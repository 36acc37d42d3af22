-- uses: silver_transactions
WITH merchants AS (
    SELECT
        date_trunc('month', txn_timestamp) AS txn_month,
        lower(trim(merchant, ' ')) AS merchant,
        count(*) AS txn_count,
        count(*) FILTER (is_flagged) AS flagged_count,
        (sum(amount) FILTER (is_flagged))::DECIMAL(23, 2) AS flagged_amount,
        count(DISTINCT account_id) FILTER (is_flagged) AS flagged_account_count
    FROM silver_transactions
    GROUP BY ALL
)
SELECT
    txn_month,
    merchant,
    row_number() OVER (
        PARTITION BY txn_month ORDER BY flagged_count DESC, flagged_amount DESC, merchant
    )::INTEGER AS risk_rank,
    * EXCLUDE (txn_month, merchant)
FROM merchants
WHERE merchant != '' AND flagged_count > 0
QUALIFY risk_rank <= 20
