SELECT DISTINCT source_table_full_name AS src, target_table_full_name AS dst
FROM table_lineage
WHERE src != dst
