WITH lines AS (SELECT line_id, file_name, string_split(raw_line, '|') AS f FROM transaction_feed),
judged AS (
    SELECT
        *,
        len(f) = 10 AND f[1] = 'D'
            AND regexp_full_match(f[2], '\d{0,18}') AND regexp_full_match(f[3], '\d{0,18}')
            AND (f[4] = '' OR regexp_full_match(f[4], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND try_cast(f[4] AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM f[4])
            AND regexp_full_match(f[5], '(-?\d{1,13}\.\d\d)?') AS well_formed
    FROM lines
    WHERE f[1] NOT IN ('H', 'T')
)
SELECT
    line_id,
    file_name,
    well_formed,
    nullif(f[2], '')::BIGINT AS transaction_id,
    nullif(f[3], '')::BIGINT AS account_id,
    nullif(f[4], '')::TIMESTAMPTZ AS txn_timestamp,
    nullif(f[5], '')::DECIMAL(15, 2) AS amount,
    nullif(f[6], '') AS currency,
    nullif(f[7], '') AS merchant,
    nullif(f[8], '') AS txn_type,
    nullif(f[9], '') AS channel,
    nullif(f[10], '') AS country
FROM (SELECT * REPLACE (if(well_formed, f, NULL) AS f) FROM judged)
