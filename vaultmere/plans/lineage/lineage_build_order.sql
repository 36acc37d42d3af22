-- uses: lineage_impact
WITH RECURSIVE mutual (node, other) AS (
    (SELECT upstream_table, downstream_table FROM lineage_impact
    INTERSECT SELECT downstream_table, upstream_table FROM lineage_impact)
    UNION SELECT src, src FROM lineage_edges
    UNION SELECT dst, dst FROM lineage_edges
),
units AS (SELECT node, min(other) AS unit_name, count(*) AS unit_size FROM mutual GROUP BY ALL),
levels (unit_name, build_level) AS (
    SELECT unit_name, 0 FROM units
    UNION
    SELECT target.unit_name, build_level + 1
    FROM levels
    JOIN units AS source USING (unit_name)
    JOIN lineage_edges ON src = source.node
    JOIN units AS target ON dst = target.node AND target.unit_name != source.unit_name
)
SELECT node AS table_full_name, unit_name, unit_size, max(build_level) AS build_level
FROM units
JOIN levels USING (unit_name)
GROUP BY ALL
