WITH first_run AS (FROM id_pages WHERE run_number = (SELECT min(run_number) FROM id_pages)),
    no_headers AS (FROM basic_changes WHERE false),
    no_lines AS (FROM service_changes WHERE false)
SELECT 'first' AS run, *
FROM (
    WITH id_pages AS (FROM first_run),
        basic_changes AS (FROM no_headers),
        service_changes AS (FROM no_lines)
    FROM {{merged_run_cells}}
)
UNION ALL
SELECT 'last', * FROM {{merged_run_cells}}
