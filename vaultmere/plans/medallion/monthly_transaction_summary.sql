-- uses: silver_accounts, silver_transactions
SELECT
    account_id,
    account_type,
    date_trunc('month', txn_timestamp) AS txn_month,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(23, 2) AS total_amount,
    -- Whole cents, because DuckDB divides decimals as doubles.
    (((total_amount * 200)::HUGEINT + txn_count) // (2 * txn_count) * 0.01)::DECIMAL(13, 2)
        AS avg_amount,
    count(*) FILTER (is_flagged) AS flagged_txn_count
FROM silver_transactions
JOIN silver_accounts USING (account_id)
GROUP BY account_id, account_type, txn_month
