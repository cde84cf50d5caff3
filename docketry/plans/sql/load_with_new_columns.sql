WITH kept AS (
    SELECT year_number, record
    FROM {{fetched_years}}
    WHERE dataset = 'services' AND year_number >= 2024 AND dataset NOT IN {{refused_datasets}}
), loaded AS (
    SELECT {{parsed_year}} AS year_number, to_json(struct_pack({{line_columns}})) AS record
    FROM raw_services
    WHERE coalesce({{parsed_year}}, -1) NOT IN (SELECT year_number FROM kept)
    UNION ALL
    FROM kept
), names AS (
    SELECT unnest(json_keys('{{line_shape}}')) AS column_name
    UNION
    SELECT unnest(json_keys(record)) FROM kept
), filled AS (
    SELECT year_number, entry.key AS column_name, count(*) AS filled
    FROM loaded, json_each(record) entry
    WHERE entry.type <> 'NULL'
    GROUP BY ALL
)
SELECT y.year_number AS funding_year, n.column_name, y.row_count, coalesce(f.filled, 0) AS filled
FROM (SELECT year_number, count(*) AS row_count FROM loaded GROUP BY ALL) y
CROSS JOIN names n
LEFT JOIN filled f
    ON f.year_number IS NOT DISTINCT FROM y.year_number AND f.column_name = n.column_name
