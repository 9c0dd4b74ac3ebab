-- uses: raw_columns, raw_cells
WITH read_back AS (
    SELECT * EXCLUDE (is_text) REPLACE (CASE
        -- The texts that are read as a missing value.
        WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
            '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL
        WHEN is_text OR isfinite(TRY_CAST(value AS DOUBLE)) THEN value END AS value)
    FROM raw_cells JOIN raw_columns USING (table_name, column_name)
), kept AS (
    SELECT * FROM read_back QUALIFY count(value) OVER (PARTITION BY table_name, row_id) > 0
)
SELECT table_name, column_name,
    count(row_id) AS row_count,
    count(value) AS filled,
    count(DISTINCT value) AS distinct_values,
    sum(if(is_text, coalesce(strlen(value), 0), NULL))::BIGINT AS text_bytes
FROM raw_columns LEFT JOIN kept USING (table_name, column_name)
GROUP BY ALL
