-- uses: transactions_deduplicated, transaction_feed_ingest
WITH fed AS (
    SELECT DISTINCT ON (transaction_id) * EXCLUDE (line_id, file_name, well_formed)
    FROM transaction_feed_ingest
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND txn_timestamp IS NOT NULL
        AND currency IS NOT NULL AND amount > 0 AND amount < 10000000000
    ORDER BY transaction_id, line_id DESC
)
SELECT
    * REPLACE (amount::DECIMAL(12, 2) AS amount),
    country != 'USA' AS is_foreign,
    amount > 3000 AS is_high_value,
    is_high_value OR (is_foreign AND amount > 1000) AS is_flagged,
    if(
        is_high_value,
        if(is_foreign, 'High value + foreign country', 'High value transaction'),
        if(is_flagged, 'Elevated foreign transaction', NULL)
    ) AS flagged_reason,
    if(transaction_id IN (SELECT transaction_id FROM valid_transactions), 'updated', 'inserted')
        AS outcome
FROM fed
UNION ALL
SELECT * EXCLUDE (copy_count), 'kept'
FROM transactions_deduplicated
ANTI JOIN fed USING (transaction_id)
