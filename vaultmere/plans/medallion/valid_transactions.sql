SELECT * REPLACE (amount::DECIMAL(12, 2) AS amount)
FROM transactions_raw
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND txn_timestamp IS NOT NULL
    AND currency IS NOT NULL AND amount > 0 AND amount < 10000000000
