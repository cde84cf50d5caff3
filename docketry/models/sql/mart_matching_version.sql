WITH own_version AS (
    SELECT l.*
    FROM (SELECT *, {{parsed_year}} AS line_year FROM raw_services) l
    JOIN {{staged_headers}} h
        ON l.application_number = h.application_number AND l.line_year = h.funding_year
    WHERE l.form_version IS NOT DISTINCT FROM h.form_version
)
SELECT * FROM (WITH raw_services AS (FROM own_version) FROM {{build_mart}})
