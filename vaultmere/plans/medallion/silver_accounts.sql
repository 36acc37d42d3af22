-- uses: account_candidates
SELECT *, TIMESTAMPTZ '2025-07-01' AS _ingested_at
FROM account_candidates
WHERE customer_id IS NOT NULL AND account_type IS NOT NULL AND open_date IS NOT NULL
    AND status IN ('ACTIVE', 'DORMANT', 'CLOSED')
