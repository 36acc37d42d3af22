-- uses: lineage_edges, last_writes
SELECT
    target.*,
    count(*) AS newer_source_count,
    first(src ORDER BY source.last_written_at DESC, src) AS newest_source,
    max(source.last_written_at) AS source_written_at
FROM lineage_edges
JOIN last_writes AS source ON source.table_full_name = src
JOIN last_writes AS target ON target.table_full_name = dst
WHERE source.last_written_at > target.last_written_at
GROUP BY ALL
