-- uses: transactions_deduplicated, silver_accounts, usable_account_changes
WITH moments AS (
    SELECT DISTINCT ON (account_id, changed_at)
        account_id, changed_at, change_id, if(op = 'D', 'DELETED', status) AS status
    FROM usable_account_changes
    ORDER BY account_id, changed_at, change_id DESC
)
SELECT
    transaction_id, made.account_id, txn_timestamp, amount,
    coalesce(moments.status, silver_accounts.status) AS status_at_time,
    change_id
FROM transactions_deduplicated AS made
LEFT JOIN silver_accounts USING (account_id)
ASOF LEFT JOIN moments ON made.account_id = moments.account_id AND txn_timestamp >= changed_at
WHERE status_at_time != 'ACTIVE'
