-- uses: silver_transactions
WITH received AS (
    SELECT txn_timestamp::DATE AS txn_date, count(*) AS n FROM transactions_raw GROUP BY ALL
),
accepted AS (
    SELECT
        txn_timestamp::DATE AS txn_date,
        count(*) AS valid,
        count(DISTINCT transaction_id) AS ids,
        count(*) FILTER (is_flagged) AS flagged
    FROM silver_transactions
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS txn_date
    FROM received
)
SELECT
    txn_date,
    coalesce(n, 0) AS row_count,
    row_count - coalesce(valid, 0) AS invalid_count,
    coalesce(valid - ids, 0) AS duplicate_count,
    ((20000 * flagged + valid) // (2 * valid) * 0.01)::DECIMAL(5, 2) AS flagged_pct,
    if(count(*) OVER week = 7, row_count / (sum(n) OVER week / 7), NULL) AS volume_ratio
FROM calendar
LEFT JOIN received USING (txn_date)
LEFT JOIN accepted USING (txn_date)
WINDOW week AS (ORDER BY txn_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
