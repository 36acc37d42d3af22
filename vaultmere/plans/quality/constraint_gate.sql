-- uses: broken_rules
WITH enforced (table_name, constraint_name) AS (
    SELECT 'customers', unnest([
        'null_customer_id', 'null_first_name', 'null_last_name', 'null_email', 'null_ssn',
        'null_dob', 'chk_customers_dob'])
    UNION ALL SELECT 'accounts', unnest([
        'null_account_id', 'null_customer_id', 'null_account_type', 'null_open_date',
        'null_status', 'chk_accounts_status'])
    UNION ALL SELECT 'transactions', unnest([
        'null_transaction_id', 'null_account_id', 'null_txn_timestamp', 'null_amount',
        'null_currency', 'chk_transactions_amount', 'amount_overflow'])
),
keyed AS (FROM transactions_raw WHERE transaction_id IS NOT NULL)
SELECT *, enforced AND violation_count > 0 AS blocks_load
FROM (
    SELECT *, true, (
        SELECT count(row_key) FROM broken_rules
        WHERE table_name = enforced.table_name AND list_contains(rules, constraint_name))
    FROM enforced
    UNION ALL SELECT 'customers', 'pk_customers', false, count(*) - count(DISTINCT customer_id)
    FROM customer_candidates
    UNION ALL SELECT 'accounts', 'pk_accounts', false, count(*) - count(DISTINCT account_id)
    FROM account_candidates
    UNION ALL
    SELECT 'transactions', 'pk_transactions', false, count(*) - count(DISTINCT transaction_id)
    FROM keyed
    UNION ALL SELECT 'accounts', 'fk_accounts_customer', false, count(customer_id)
    FROM account_candidates ANTI JOIN customer_candidates USING (customer_id)
    UNION ALL SELECT 'transactions', 'fk_transactions_account', false, count(account_id)
    FROM keyed ANTI JOIN account_candidates USING (account_id)
) AS report (table_name, constraint_name, enforced, violation_count)
