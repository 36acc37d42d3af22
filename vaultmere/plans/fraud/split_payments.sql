-- uses: transactions_deduplicated, silver_accounts
WITH pauses AS (
    SELECT
        customer_id, account_id, txn_timestamp, amount,
        txn_timestamp - lag(txn_timestamp) OVER (PARTITION BY customer_id ORDER BY txn_timestamp)
            AS pause
    FROM transactions_deduplicated
    JOIN silver_accounts USING (account_id)
    WHERE amount BETWEEN 2400 AND 3000
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 24 HOUR)
        OVER (PARTITION BY customer_id ORDER BY txn_timestamp) AS episode
    FROM pauses
)
SELECT
    customer_id,
    min(txn_timestamp) AS episode_start,
    max(txn_timestamp) AS episode_end,
    count(*) AS txn_count,
    count(DISTINCT account_id) AS account_count,
    sum(amount)::DECIMAL(23, 2) AS total_amount
FROM numbered
GROUP BY customer_id, episode
HAVING txn_count >= 3
