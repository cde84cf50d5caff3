SELECT row_id, updated_at, {{line_columns}}
FROM (FROM raw_services UNION ALL BY NAME FROM service_changes)
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC
) = 1
