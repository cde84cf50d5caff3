WITH kept AS (
    SELECT * FROM {{feed_lines}}
    WHERE {{parsed_year}} >= 2024 AND 'services' NOT IN {{refused_datasets}}
)
SELECT {{line_columns}}
FROM raw_services
WHERE coalesce({{parsed_year}}, -1) NOT IN (SELECT {{parsed_year}} FROM kept)
UNION ALL
SELECT {{line_columns}} FROM kept
