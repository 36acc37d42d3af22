SELECT target_table_full_name AS table_full_name, max(event_time) AS last_written_at
FROM table_lineage
GROUP BY ALL
