SELECT row_id, updated_at, {{header_columns}}
FROM (FROM raw_basic UNION ALL BY NAME FROM basic_changes)
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC
) = 1
