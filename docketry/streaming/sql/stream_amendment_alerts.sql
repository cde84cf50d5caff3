WITH sightings AS (
    SELECT * REPLACE ({{parsed_year}} AS funding_year)
    FROM (FROM raw_basic UNION ALL BY NAME FROM basic_changes)
), once_amended AS (
    SELECT *
    FROM sightings
    WHERE application_number IS NOT NULL AND funding_year IS NOT NULL
    WINDOW so_far AS (
        PARTITION BY application_number, funding_year ORDER BY delivery_id NULLS FIRST
    )
    QUALIFY bool_or(form_version = 'Original') OVER so_far
        AND bool_or(form_version = 'Current') OVER so_far
)
SELECT
    application_number, funding_year, delivery_id, batch_id, updated_at,
    form_version AS completing_version
FROM once_amended
QUALIFY delivery_id IS NOT NULL AND row_number() OVER (
    PARTITION BY application_number, funding_year ORDER BY delivery_id NULLS FIRST
) = 1
