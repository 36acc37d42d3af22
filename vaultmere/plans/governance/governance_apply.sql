-- uses: customer_360
WITH masked AS (
    SELECT * REPLACE (
        '***@' || string_split(email, '@')[2] AS email,
        'XXX-XXX-' || right(phone, 4) AS phone,
        'XXX-XX-' || right(ssn, 4) AS ssn
    )
    FROM customer_360
)
SELECT unnest(['data_engineers', 'compliance_officers', 'admins']) AS role, * FROM customer_360
UNION ALL SELECT 'analysts', * FROM masked
UNION ALL SELECT 'fraud_investigators', * FROM masked WHERE flagged_txn_count > 0
