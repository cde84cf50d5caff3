WITH entries AS (
    SELECT *, [{{header_columns}}] AS content
    FROM (FROM raw_basic UNION ALL BY NAME FROM basic_changes)
    QUALIFY row_number() OVER (PARTITION BY row_id, updated_at ORDER BY delivery_id DESC) = 1
), changed AS (
    SELECT *
    FROM entries
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY row_id ORDER BY updated_at NULLS FIRST
    )
)
SELECT
    row_id,
    (row_number() OVER timeline)::INTEGER AS revision,
    updated_at AS valid_from,
    lead(updated_at) OVER timeline AS valid_to,
    valid_to IS NULL AS is_latest,
    application_number, funding_year, form_version, f470_status, billed_entity_name,
    billed_entity_state, last_modified_datetime
FROM changed
WINDOW timeline AS (PARTITION BY row_id ORDER BY updated_at NULLS FIRST)
