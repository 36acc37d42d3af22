-- uses: silver_transactions
WITH verdicts AS (
    SELECT
        date_trunc('month', txn_timestamp) AS txn_month,
        if(is_flagged, flagged_reason, if(NOT is_flagged, 'Not flagged', 'Undecided')) AS verdict,
        count(*) AS txn_count,
        count(DISTINCT account_id) AS account_count,
        sum(amount)::DECIMAL(23, 2) AS total_amount
    FROM silver_transactions
    GROUP BY ALL
)
SELECT verdicts.*, ((20000 * txn_count + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS txn_pct
FROM verdicts
JOIN (SELECT txn_month, sum(txn_count) AS n FROM verdicts GROUP BY ALL) USING (txn_month)
