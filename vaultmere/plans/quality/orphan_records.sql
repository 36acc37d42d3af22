-- uses: silver_customers, silver_accounts, silver_transactions
SELECT
    child_table,
    missing_key,
    count(*) AS orphan_count,
    sum(amount)::DECIMAL(23, 2) AS amount_total,
    if(arrived, 'rejected', 'absent') AS cause
FROM (
    SELECT 'accounts', customer_id, NULL, customer_id IN (SELECT customer_id FROM customers_raw)
    FROM silver_accounts ANTI JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT 'transactions', account_id, amount, account_id IN (SELECT account_id FROM accounts_raw)
    FROM silver_transactions ANTI JOIN silver_accounts USING (account_id)
) AS orphans (child_table, missing_key, amount, arrived)
GROUP BY ALL
