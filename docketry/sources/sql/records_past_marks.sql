SELECT *, record ->> '$.funding_year' AS funding_year
FROM (
    SELECT dataset, resource_id, run_number, unnest(new_records, max_depth := 2)
    FROM {{followed_marks}}
)
WHERE {{parsed_year}} >= 2024
