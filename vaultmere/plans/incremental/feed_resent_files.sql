WITH files AS (
    SELECT
        file_name,
        list(raw_line ORDER BY raw_line) AS records,
        min(received_at) AS received_at,
        min(line_id) AS first_line
    FROM transaction_feed
    WHERE split_part(raw_line, '|', 1) NOT IN ('H', 'T')
    GROUP BY file_name
)
SELECT
    file_name,
    first_value(file_name) OVER (PARTITION BY records ORDER BY first_line) AS original_file_name,
    len(records) AS record_count,
    received_at
FROM files
QUALIFY file_name != original_file_name
