-- What an incremental refresh reports once it has seen all of id_pages and both change logs.
WITH downloaded AS MATERIALIZED {{records_past_marks}},
rejected AS MATERIALIZED {{quarantine_bad_records}},
new_headers AS MATERIALIZED (
    SELECT row_id, {{header_columns}}
    FROM (
        SELECT row_id, resource_id, unnest(json_transform(record, '{{header_shape}}'))
        FROM downloaded WHERE dataset = 'basic'
        UNION ALL BY NAME
        FROM basic_changes
        WHERE {{parsed_year}} >= 2024
            AND delivery_id NOT IN (SELECT delivery_id FROM rejected WHERE dataset = 'basic')
    )
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC, resource_id DESC
    ) = 1
), new_lines AS MATERIALIZED (
    SELECT row_id, {{line_columns}}
    FROM (
        SELECT row_id, resource_id, unnest(json_transform(record, '{{line_shape}}'))
        FROM downloaded WHERE dataset = 'services'
        UNION ALL BY NAME
        FROM service_changes
        WHERE {{parsed_year}} >= 2024
            AND delivery_id NOT IN (SELECT delivery_id FROM rejected WHERE dataset = 'services')
    )
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC, resource_id DESC
    ) = 1
), unfinished AS MATERIALIZED (
    SELECT dataset, resource_id
    FROM {{followed_marks}}
    WHERE outcome <> 'goes_on'
    GROUP BY ALL
    HAVING arg_max(outcome, run_number) <> 'complete'
)
SELECT *
FROM (
    WITH raw_basic AS (FROM new_headers), raw_services AS (FROM new_lines)
    FROM {{refreshed_cells}}
)
WHERE report IN ('tables', 'quality_gate') OR NOT EXISTS (FROM unfinished)
