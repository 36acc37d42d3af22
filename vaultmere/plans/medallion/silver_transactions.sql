-- uses: valid_transactions
SELECT
    *,
    country != 'USA' AS is_foreign,
    amount > 3000 AS is_high_value,
    is_high_value OR (is_foreign AND amount > 1000) AS is_flagged,
    if(
        is_high_value,
        if(is_foreign, 'High value + foreign country', 'High value transaction'),
        if(is_flagged, 'Elevated foreign transaction', NULL)
    ) AS flagged_reason,
    TIMESTAMPTZ '2025-07-01' AS _ingested_at
FROM valid_transactions
