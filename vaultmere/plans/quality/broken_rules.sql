-- uses: customer_candidates, account_candidates
SELECT table_name, row_key, list_sort(list_distinct(rules)) AS rules
FROM (
    SELECT 'customers', customer_id, [
        if(customer_id IS NULL, 'null_customer_id', NULL),
        if(first_name IS NULL, 'null_first_name', NULL),
        if(last_name IS NULL, 'null_last_name', NULL),
        if(email IS NULL, 'null_email', NULL),
        if(ssn IS NULL, 'null_ssn', NULL),
        if(dob IS NULL, 'null_dob', NULL),
        if(dob >= DATE '2025-07-01', 'chk_customers_dob', NULL)
    ]
    FROM (FROM customer_candidates UNION ALL FROM customers_raw WHERE customer_id IS NULL)
    UNION ALL
    SELECT 'accounts', account_id, [
        if(account_id IS NULL, 'null_account_id', NULL),
        if(customer_id IS NULL, 'null_customer_id', NULL),
        if(account_type IS NULL, 'null_account_type', NULL),
        if(open_date IS NULL, 'null_open_date', NULL),
        if(status IS NULL, 'null_status', NULL),
        if(status NOT IN ('ACTIVE', 'DORMANT', 'CLOSED'), 'chk_accounts_status', NULL)
    ]
    FROM (FROM account_candidates UNION ALL FROM accounts_raw WHERE account_id IS NULL)
    UNION ALL
    SELECT 'transactions', transaction_id, [
        if(transaction_id IS NULL, 'null_transaction_id', NULL),
        if(account_id IS NULL, 'null_account_id', NULL),
        if(txn_timestamp IS NULL, 'null_txn_timestamp', NULL),
        if(amount IS NULL, 'null_amount', NULL),
        if(currency IS NULL, 'null_currency', NULL),
        if(amount <= 0, 'chk_transactions_amount', NULL),
        if(amount >= 10000000000, 'amount_overflow', NULL)
    ]
    FROM transactions_raw
) AS examined (table_name, row_key, rules)
