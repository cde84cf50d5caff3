WITH headers AS (
    SELECT 'change' AS source, * EXCLUDE (funding_year) FROM basic_changes
    UNION ALL BY NAME
    SELECT 'stored' AS source, * EXCLUDE (funding_year) FROM {{staged_headers}}
)
SELECT
    l.delivery_id, l.application_number, l.updated_at,
    coalesce(h.source, 'none') AS header_source,
    h.row_id AS header_row_id, h.form_version, h.f470_status, h.billed_entity_state
FROM service_changes l
LEFT JOIN headers h
    ON h.application_number = l.application_number
    AND coalesce(h.updated_at, '-infinity') <= l.updated_at
QUALIFY row_number() OVER (
    PARTITION BY l.delivery_id ORDER BY h.updated_at DESC NULLS LAST, h.delivery_id DESC
) = 1
