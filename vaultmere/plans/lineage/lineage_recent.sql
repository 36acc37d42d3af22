SELECT source_table_full_name, target_table_full_name, source_type, target_type, event_time
FROM table_lineage
WHERE target_table_catalog = 'corebank'
ORDER BY event_time DESC, record_id DESC
LIMIT 200
