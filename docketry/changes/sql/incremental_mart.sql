WITH new_headers AS {{upsert_headers}}, new_lines AS {{merged_lines}}
SELECT *
FROM (WITH raw_basic AS (FROM new_headers), raw_services AS (FROM new_lines) FROM {{build_mart}})
