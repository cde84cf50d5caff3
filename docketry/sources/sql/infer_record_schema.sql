WITH records AS (
    SELECT dataset, record, count(*) OVER (PARTITION BY dataset) AS total FROM {{feed_records}}
)
SELECT
    dataset,
    entry.key AS field,
    count(*) FILTER (entry.type = 'VARCHAR') AS string_values,
    count(*) FILTER (entry.type IN ('OBJECT', 'ARRAY')) AS nested_values,
    count(*) FILTER (entry.type NOT IN ('VARCHAR', 'OBJECT', 'ARRAY', 'NULL')) AS other_values,
    max(total) - count(*) FILTER (entry.type <> 'NULL') AS missing,
    CASE dataset
        WHEN 'basic' THEN list_contains(json_keys('{{header_shape}}'), entry.key)
        WHEN 'services' THEN list_contains(json_keys('{{line_shape}}'), entry.key)
        ELSE false
    END AS declared
FROM records, json_each(record) entry
GROUP BY dataset, entry.key
