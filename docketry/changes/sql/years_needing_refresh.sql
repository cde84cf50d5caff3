WITH marks AS (
    SELECT
        batch_id,
        greatest(
            (SELECT max(row_id) FROM raw_services),
            (SELECT max(row_id) FROM service_changes c WHERE c.batch_id < b.batch_id)
        ) AS mark
    FROM (SELECT DISTINCT batch_id FROM service_changes) b
), appended AS (
    SELECT DISTINCT row_id, [{{line_columns}}] AS held FROM raw_services
    UNION ALL
    SELECT row_id, arg_min([{{line_columns}}], delivery_id)
    FROM service_changes
    JOIN marks USING (batch_id)
    WHERE mark IS NULL OR row_id > mark
    GROUP BY row_id
)
SELECT
    {{parsed_year}} AS funding_year,
    count(*) AS records,
    count(*) FILTER (held IS NULL) AS missing,
    count(held) FILTER (held IS DISTINCT FROM [{{line_columns}}]) AS stale,
    missing + stale > 0 AS needs_refresh
FROM {{merged_lines}}
LEFT JOIN appended USING (row_id)
GROUP BY 1
