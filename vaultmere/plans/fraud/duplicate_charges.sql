-- uses: transactions_deduplicated
SELECT
    transaction_id, account_id, merchant, amount, currency, txn_timestamp,
    lag(transaction_id) OVER alike AS previous_transaction_id,
    lag(txn_timestamp) OVER alike AS previous_timestamp
FROM transactions_deduplicated
WHERE merchant IS NOT NULL
WINDOW alike AS (
    PARTITION BY account_id, merchant, amount, currency ORDER BY txn_timestamp, transaction_id
)
QUALIFY txn_timestamp - previous_timestamp <= INTERVAL 60 SECOND
