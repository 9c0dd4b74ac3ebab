-- uses: raw_columns, raw_cells
WITH counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies
    FROM raw_cells
)
SELECT 'raw_' || table_name AS table_name, column_name,
    count(row_id) AS row_count,
    count(row_id) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_values,
    coalesce(max(copies), 0) AS top_value_rows,
    max(if(is_text, length(value), NULL))::INTEGER AS max_length
FROM raw_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY 1, 2
