SELECT *
FROM accounts_raw
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY open_date DESC, customer_id DESC, account_type DESC, status DESC, branch_country DESC
) = 1
