-- uses: silver_customers, silver_accounts, silver_transactions
SELECT silver_transactions.*, account_type, customer_id, first_name, last_name, risk_segment
FROM silver_transactions
JOIN silver_accounts USING (account_id)
JOIN silver_customers USING (customer_id)
