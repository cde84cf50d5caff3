SELECT
    count(*) - count(billed_entity_state) AS applications_with_null_state,
    (20000 * applications_with_null_state + count(*)) // (2 * nullif(count(*), 0)) / 100
        AS percentage
FROM {{staged_headers}}
