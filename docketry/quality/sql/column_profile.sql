WITH names(table_name, column_name) AS (
    SELECT 'raw_basic', unnest(json_keys('{{header_shape}}'))
    UNION ALL
    SELECT 'raw_services', unnest(json_keys('{{line_shape}}'))
), cells(table_name, column_name, cell) AS (
    SELECT 'raw_basic', unnest(json_keys('{{header_shape}}')), unnest([{{header_columns}}])
    FROM raw_basic
    UNION ALL
    SELECT 'raw_services', unnest(json_keys('{{line_shape}}')), unnest([{{line_columns}}])
    FROM raw_services
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells
)
SELECT
    table_name, column_name,
    count(copies) AS row_count,
    count(copies) - count(cell) AS "nulls",
    count(*) FILTER (trim(cell, ' ') = '') AS blanks,
    count(*) FILTER (regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) AS numbers,
    count(DISTINCT cell) AS distinct_values,
    min(length(cell))::INTEGER AS min_length,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY copies DESC, cell) AS top_value,
    coalesce(max(copies), 0) AS top_count
FROM names
LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
