-- uses: silver_customers
WITH RECURSIVE held AS (
    UNPIVOT (
        SELECT
            customer_id,
            email,
            regexp_replace(ssn, '\D', '', 'g') AS ssn,
            right(regexp_replace(phone, '\D', '', 'g'), 10) AS phone
        FROM silver_customers
    ) ON email, ssn, phone INTO NAME kind VALUE identifier
),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached
    JOIN held AS ours ON ours.customer_id = other_id AND trim(ours.identifier, '0') != ''
    JOIN held AS theirs USING (kind, identifier)
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY ALL
