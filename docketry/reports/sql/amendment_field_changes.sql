WITH versions AS (
    SELECT *, {{parsed_year}} AS year_number
    FROM raw_basic
    QUALIFY row_number() OVER (
        PARTITION BY application_number, year_number, form_version ORDER BY row_id DESC
    ) = 1
), cells AS (
    SELECT
        application_number, year_number, form_version,
        unnest(json_keys('{{header_shape}}')) AS column_name,
        unnest([{{header_columns}}]) AS cell
    FROM versions
)
SELECT
    application_number, year_number AS funding_year, column_name,
    o.cell AS original_value,
    c.cell AS current_value
FROM (FROM cells WHERE form_version = 'Original') o
JOIN (FROM cells WHERE form_version = 'Current') c
    USING (application_number, year_number, column_name)
WHERE o.cell IS DISTINCT FROM c.cell AND column_name NOT IN ('funding_year', 'form_version')
