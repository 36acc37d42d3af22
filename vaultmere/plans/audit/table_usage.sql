-- uses: table_reads, last_writes
SELECT
    table_full_name,
    count(event_id) AS read_count,
    count(DISTINCT user_email) AS reader_count,
    max(event_time) AS last_read_at,
    last_written_at,
    CASE
        WHEN last_read_at >= TIMESTAMPTZ '2025-04-02' THEN 'read'
        WHEN last_written_at >= TIMESTAMPTZ '2025-04-02' THEN 'written_only'
        ELSE 'idle'
    END AS usage_status
FROM (
    SELECT DISTINCT concat_ws('.', catalog_name, schema_name, table_name) AS table_full_name
    FROM catalog_columns
)
LEFT JOIN table_reads USING (table_full_name)
LEFT JOIN last_writes USING (table_full_name)
GROUP BY table_full_name, last_written_at
