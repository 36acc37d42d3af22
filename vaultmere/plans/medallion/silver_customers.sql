-- uses: customer_candidates
SELECT
    * REPLACE (
        trim(first_name, ' ') AS first_name,
        trim(last_name, ' ') AS last_name,
        lower(trim(email, ' ')) AS email
    ),
    TIMESTAMPTZ '2025-07-01' AS _ingested_at
FROM customer_candidates
WHERE first_name || last_name || email || ssn IS NOT NULL AND dob < DATE '2025-07-01'
