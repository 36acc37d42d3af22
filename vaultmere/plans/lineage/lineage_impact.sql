-- uses: lineage_edges
WITH RECURSIVE reached (origin, node, hops) USING KEY (origin, node) AS (
    SELECT src, dst, 1 FROM lineage_edges
    UNION ALL
    SELECT reached.origin, dst, reached.hops + 1
    FROM reached
    JOIN lineage_edges ON src = reached.node
    ANTI JOIN recurring.reached AS known ON known.origin = reached.origin AND known.node = dst
)
SELECT origin AS upstream_table, node AS downstream_table, hops AS hop_count
FROM reached
WHERE origin != node
