-- uses: lineage_impact, pii_tables
SELECT
    downstream_table AS table_full_name,
    count(*) AS pii_source_count,
    first(upstream_table ORDER BY lineage_impact.hop_count, upstream_table) AS nearest_source,
    min(hop_count) AS hop_count,
    downstream_table IN (FROM pii_tables) AS is_tagged
FROM lineage_impact
WHERE upstream_table IN (FROM pii_tables)
GROUP BY downstream_table
