-- uses: silver_customers
WITH people AS (
    SELECT
        customer_id, dob, zip,
        regexp_replace(ssn, '\D', '', 'g') AS ssn,
        lower(first_name || ' ' || last_name) AS name
    FROM silver_customers
),
-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
pairs AS (
    SELECT
        one.customer_id,
        other.customer_id AS other_customer_id,
        array_to_string(list_sort(list_distinct(string_split(one.name || other.name, ''))), '')
            AS alphabet,
        array_to_string([chr(code) FOR code IN range(1, 128)::INTEGER[]], '') AS bytes,
        one.name AS name,
        other.name AS other_name,
        one.ssn = other.ssn AS same_ssn
    FROM people AS one
    JOIN people AS other USING (dob, zip)
    WHERE one.customer_id < other.customer_id
)
SELECT
    customer_id,
    other_customer_id,
    levenshtein(translate(name, alphabet, bytes), translate(other_name, alphabet, bytes))::INTEGER
        AS name_distance,
    same_ssn
FROM pairs
WHERE name_distance <= 2
