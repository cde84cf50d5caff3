WITH merged AS {{upsert_headers}}
SELECT
    application_number, row_id, funding_year, form_version, f470_status, billed_entity_name,
    billed_entity_state, last_modified_datetime
FROM (WITH raw_basic AS (FROM merged) FROM {{staged_headers}})
