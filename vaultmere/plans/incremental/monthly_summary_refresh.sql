-- uses: silver_accounts, transactions_upsert
WITH vacated AS (
    SELECT DISTINCT former.account_id, date_trunc('month', former.txn_timestamp) AS txn_month
    FROM transactions_deduplicated AS former
    JOIN transactions_upsert USING (transaction_id)
    WHERE outcome = 'updated'
)
SELECT
    account_id,
    account_type,
    txn_month,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(23, 2) AS total_amount,
    (((total_amount * 200)::HUGEINT + txn_count) // (2 * txn_count) * 0.01)::DECIMAL(13, 2)
        AS avg_amount,
    count(*) FILTER (is_flagged) AS flagged_txn_count,
    bool_or(outcome != 'kept' OR vacated.account_id IS NOT NULL) AS touched
FROM (SELECT *, date_trunc('month', txn_timestamp) AS txn_month FROM transactions_upsert)
JOIN silver_accounts USING (account_id)
LEFT JOIN vacated USING (account_id, txn_month)
GROUP BY account_id, account_type, txn_month
