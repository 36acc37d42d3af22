-- uses: transactions_deduplicated
SELECT
    *,
    lag(transaction_id) OVER in_order AS previous_transaction_id,
    lag(txn_timestamp) OVER in_order AS previous_timestamp,
    lag(country) OVER in_order AS previous_country
FROM (
    SELECT transaction_id, account_id, txn_timestamp, upper(trim(country, ' ')) AS country
    FROM transactions_deduplicated
    WHERE channel IN ('POS', 'ATM')
)
WHERE country != ''
WINDOW in_order AS (PARTITION BY account_id ORDER BY txn_timestamp, transaction_id)
QUALIFY country != previous_country AND txn_timestamp - previous_timestamp <= INTERVAL 2 HOUR
