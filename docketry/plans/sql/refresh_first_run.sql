WITH no_headers AS (FROM raw_basic WHERE false), no_lines AS (FROM raw_services WHERE false)
SELECT *
FROM (
    WITH raw_basic AS (FROM no_headers), raw_services AS (FROM no_lines)
    FROM {{refresh_stored_tables}}
)
