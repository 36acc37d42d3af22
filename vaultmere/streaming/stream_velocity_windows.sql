-- uses: silver_transactions
SELECT
    account_id,
    time_bucket(INTERVAL 5 MINUTE, txn_timestamp) - to_minutes(earlier) AS window_start,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(23, 2) AS total_amount,
    count(*) FILTER (is_flagged) AS flagged_txn_count
FROM (SELECT *, unnest([0, 5]) AS earlier FROM silver_transactions)
GROUP BY ALL
HAVING txn_count >= 5
