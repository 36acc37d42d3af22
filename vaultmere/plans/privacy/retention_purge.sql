-- uses: customer_360
SELECT
    customer_id,
    account_count AS accounts_removed,
    total_txn_count AS transactions_removed,
    last_txn_at
FROM customer_360
WHERE account_count > 0
    AND customer_id NOT IN (SELECT customer_id FROM silver_accounts WHERE status != 'CLOSED')
    AND coalesce(last_txn_at < TIMESTAMPTZ '2025-04-02', true)
