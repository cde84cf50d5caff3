-- Downloaded headers are numbered after the stored ones, in the order in which they win ties.
WITH kept AS (
    SELECT * FROM {{feed_headers}}
    WHERE {{parsed_year}} >= 2024 AND 'basic' NOT IN {{refused_datasets}}
)
SELECT row_id, {{header_columns}}
FROM raw_basic
WHERE coalesce({{parsed_year}}, -1) NOT IN (SELECT {{parsed_year}} FROM kept)
UNION ALL
SELECT
    (SELECT coalesce(max(row_id), 0) FROM raw_basic)
        + row_number() OVER (ORDER BY resource_id, page_offset, place),
    {{header_columns}}
FROM kept
