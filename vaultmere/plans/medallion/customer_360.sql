-- uses: silver_customers, silver_accounts, owned_transactions
SELECT customer.* EXCLUDE (address, zip, created_at, _ingested_at), holdings.*, activity.*
FROM silver_customers AS customer,
LATERAL (
    SELECT count(*) AS account_count, count(*) FILTER (status = 'ACTIVE') AS active_account_count
    FROM silver_accounts
    WHERE customer_id = customer.customer_id
) AS holdings,
LATERAL (
    SELECT
        count(*) AS total_txn_count,
        sum(amount)::DECIMAL(23, 2) AS total_txn_amount,
        count(*) FILTER (is_flagged) AS flagged_txn_count,
        max(txn_timestamp) AS last_txn_at
    FROM owned_transactions
    WHERE customer_id = customer.customer_id
) AS activity
