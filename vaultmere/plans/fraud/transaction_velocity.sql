-- uses: transactions_deduplicated
SELECT
    transaction_id, account_id, txn_timestamp,
    count(*) OVER recent AS window_count,
    (sum(amount) OVER recent)::DECIMAL(23, 2) AS window_amount
FROM transactions_deduplicated
WINDOW recent AS (PARTITION BY account_id ORDER BY txn_timestamp RANGE INTERVAL 10 MINUTE PRECEDING)
QUALIFY window_count >= 5
