-- uses: silver_transactions
SELECT DISTINCT * EXCLUDE (_ingested_at) FROM silver_transactions
