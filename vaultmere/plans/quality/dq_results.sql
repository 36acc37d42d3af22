-- uses: silver_customers, silver_accounts, silver_transactions, orphan_records
SELECT
    check_name,
    metric::DECIMAL(27, 2) AS metric_value,
    if(wanted = 'any', 'INFO', if((wanted = 'some') = (metric > 0), 'PASS', 'FAIL')) AS status,
    TIMESTAMPTZ '2025-07-01' AS checked_at
FROM (
    VALUES
    ('customers_row_count', 'some', (SELECT count(*) FROM silver_customers)),
    ('accounts_row_count', 'some', (SELECT count(*) FROM silver_accounts)),
    ('transactions_row_count', 'some', (SELECT count(*) FROM silver_transactions)),
    ('customers_duplicate_ids', 'none',
        (SELECT count(*) - count(DISTINCT customer_id) FROM silver_customers)),
    ('null_email_customers', 'none', (SELECT count(*) - count(email) FROM silver_customers)),
    ('orphan_accounts_missing_customer', 'none',
        (SELECT coalesce(sum(orphan_count), 0) FROM orphan_records WHERE child_table = 'accounts')),
    ('orphan_transactions_missing_account', 'none',
        (SELECT coalesce(sum(orphan_count), 0) FROM orphan_records
            WHERE child_table = 'transactions')),
    ('non_positive_amount_transactions', 'none',
        (SELECT count(*) FILTER (amount <= 0) FROM silver_transactions)),
    ('flagged_transaction_pct', 'any',
        (SELECT (20000 * count(*) FILTER (is_flagged) + count(*)) // nullif(2 * count(*), 0) * 0.01
            FROM silver_transactions))
) AS checks (check_name, wanted, metric)
ORDER BY status DESC, check_name
