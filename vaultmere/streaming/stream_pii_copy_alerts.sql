-- uses: table_reads, pii_tables
SELECT
    event_id, record_id, user_email, table_full_name, target_table_full_name,
    table_reads.event_time AS read_at,
    table_lineage.event_time AS copied_at
FROM table_reads
JOIN pii_tables USING (table_full_name)
JOIN table_lineage ON source_table_full_name = table_full_name AND lower(created_by) = user_email
WHERE target_table_catalog = 'sandbox'
    AND copied_at BETWEEN read_at AND read_at + INTERVAL 30 MINUTE
