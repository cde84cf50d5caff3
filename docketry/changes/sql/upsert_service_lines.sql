SELECT
    row_id,
    CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN stored IS NOT DISTINCT FROM [{{line_columns}}] THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    updated_at, {{line_columns}}
FROM {{merged_lines}}
LEFT JOIN (SELECT DISTINCT row_id, [{{line_columns}}] AS stored FROM raw_services) USING (row_id)
WHERE updated_at IS NOT NULL
