-- uses: silver_accounts, usable_account_changes
SELECT
    account_id, customer_id, account_type, open_date, status, branch_country,
    change_id AS last_change_id
FROM (FROM usable_account_changes UNION ALL BY NAME FROM silver_accounts)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op IS DISTINCT FROM 'D'
