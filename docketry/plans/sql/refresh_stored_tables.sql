WITH new_headers AS MATERIALIZED {{loaded_headers}},
    new_lines AS MATERIALIZED {{load_service_lines}}
SELECT *
FROM (
    WITH raw_basic AS (FROM new_headers), raw_services AS (FROM new_lines)
    FROM {{refreshed_cells}}
)
WHERE NOT EXISTS (FROM {{refused_datasets}} WHERE dataset IN ('basic', 'services'))
