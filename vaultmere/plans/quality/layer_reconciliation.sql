-- uses: silver_customers, silver_accounts
SELECT
    date_trunc('month', txn_timestamp) AS txn_month,
    CASE
        WHEN transaction_id IS NULL THEN 'null_key'
        WHEN account_id IS NULL OR txn_timestamp IS NULL OR amount IS NULL OR currency IS NULL
            OR amount <= 0 OR amount >= 10000000000 THEN 'rejected'
        WHEN silver_accounts.account_id IS NULL THEN 'no_account'
        WHEN silver_customers.customer_id IS NULL THEN 'no_customer'
        ELSE 'complete'
    END AS fate,
    count(*) AS row_count,
    sum(amount)::DECIMAL(25, 2) AS amount_total
FROM transactions_raw
LEFT JOIN silver_accounts USING (account_id)
LEFT JOIN silver_customers USING (customer_id)
GROUP BY ALL
