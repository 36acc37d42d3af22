-- uses: raw_columns, raw_cells
WITH frequencies AS (SELECT *, count(*) AS n FROM raw_cells GROUP BY ALL)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_count,
    if(is_text, coalesce(sum(n) FILTER (cell != trim(cell, ' ')), 0), NULL)::BIGINT AS padded_count,
    if(is_text, max(length(cell)), NULL)::INTEGER AS max_length
FROM raw_columns
LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
