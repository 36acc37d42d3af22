-- uses: raw_columns, raw_cells
SELECT
    table_name,
    column_name,
    ordinal_position,
    count(raw_cells.table_name) AS row_count,
    row_count - count(cell) AS null_count
FROM raw_columns
LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY table_name, column_name, ordinal_position
