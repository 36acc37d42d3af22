-- uses: customer_360, monthly_transaction_summary, fraud_alerts, dq_results
SELECT layer, table_name, row_count, amount_total::DECIMAL(33, 2) AS amount_total
FROM (
    SELECT 'bronze', 'customers_raw', count(*), NULL FROM customers_raw
    UNION ALL SELECT 'bronze', 'accounts_raw', count(*), NULL FROM accounts_raw
    UNION ALL SELECT 'bronze', 'transactions_raw', count(*), sum(amount) FROM transactions_raw
    UNION ALL SELECT 'silver', 'customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver', 'accounts', count(*), NULL FROM silver_accounts
    UNION ALL SELECT 'silver', 'transactions', count(*), sum(amount) FROM silver_transactions
    UNION ALL SELECT 'gold', 'customer_360', count(*), sum(total_txn_amount) FROM customer_360
    UNION ALL SELECT 'gold', 'monthly_transaction_summary', count(*), sum(total_amount)
        FROM monthly_transaction_summary
    UNION ALL SELECT 'gold', 'fraud_alerts', count(*), sum(amount) FROM fraud_alerts
    UNION ALL SELECT 'governance', 'dq_results', count(*), NULL FROM dq_results
) AS tables (layer, table_name, row_count, amount_total)
