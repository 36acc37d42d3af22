-- uses: silver_customers, monthly_transaction_summary
WITH months AS (
    SELECT account_id, list(
        struct_pack(txn_month := strftime(txn_month, '%Y-%m'), txn_count, total_amount)
        ORDER BY txn_month
    ) AS months
    FROM monthly_transaction_summary
    GROUP BY ALL
),
holdings AS (
    SELECT customer_id, list(
        struct_pack(account_id, account_type, status, months := coalesce(months.months, []))
        ORDER BY account_id
    ) AS accounts
    FROM silver_accounts
    LEFT JOIN months USING (account_id)
    GROUP BY ALL
)
SELECT customer_id, first_name, last_name, email, ssn, dob, coalesce(accounts, []) AS accounts
FROM silver_customers
LEFT JOIN holdings USING (customer_id)
