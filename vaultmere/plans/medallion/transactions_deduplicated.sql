-- uses: silver_transactions
SELECT * EXCLUDE (_ingested_at), count(*) OVER (PARTITION BY transaction_id) AS copy_count
FROM silver_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY txn_timestamp DESC, account_id DESC, amount DESC, currency DESC, merchant DESC,
        txn_type DESC, channel DESC, country DESC
) = 1
