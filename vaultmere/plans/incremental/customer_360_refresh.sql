-- uses: customer_360, accounts_cdc_merge
WITH rebuilt AS (
    SELECT
        customer_id,
        count(DISTINCT account_id) AS account_count,
        count(DISTINCT account_id) FILTER (status = 'ACTIVE') AS active_account_count,
        count(amount) AS total_txn_count,
        sum(amount)::DECIMAL(23, 2) AS total_txn_amount,
        count(*) FILTER (is_flagged) AS flagged_txn_count,
        max(txn_timestamp) AS last_txn_at
    FROM silver_customers
    LEFT JOIN accounts_cdc_merge USING (customer_id)
    LEFT JOIN silver_transactions USING (account_id)
    GROUP BY ALL
),
earlier AS (SELECT customer_id, COLUMNS('_count$|_amount$|_at$') FROM customer_360)
SELECT rebuilt.*, rebuilt IS DISTINCT FROM earlier AS changed
FROM rebuilt
JOIN earlier USING (customer_id)
