WITH RECURSIVE edges AS (
    SELECT DISTINCT
        [source_table_full_name, source_column_name] AS src,
        [target_table_full_name, target_column_name] AS dst
    FROM column_lineage
    WHERE list_count(src || dst) = 4
),
known AS (
    SELECT [concat_ws('.', catalog_name, schema_name, table_name), column_name] AS node, mask_name
    FROM catalog_columns
),
reached (origin, node, mask, hops) USING KEY (origin, node) AS (
    SELECT node, node, mask_name, 0 FROM known WHERE mask_name IS NOT NULL
    UNION ALL
    SELECT DISTINCT reached.origin, dst, reached.mask, reached.hops + 1
    FROM reached
    JOIN edges ON src = reached.node
    ANTI JOIN recurring.reached AS seen ON seen.origin = reached.origin AND seen.node = dst
)
SELECT
    reached.node[1] AS table_full_name,
    reached.node[2] AS column_name,
    mask AS lost_mask,
    origin[1] AS source_table,
    origin[2] AS source_column,
    hops AS hop_count,
    mask_name AS current_mask,
    if(known.node IS NULL, 'uncatalogued', if(mask_name IS NULL, 'unmasked', 'other_mask')) AS gap
FROM reached
LEFT JOIN known ON known.node = reached.node
WHERE mask IS DISTINCT FROM mask_name
QUALIFY row_number() OVER (PARTITION BY reached.node, mask ORDER BY hops, origin) = 1
