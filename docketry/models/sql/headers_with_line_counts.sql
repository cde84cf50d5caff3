SELECT
    h.*,
    (
        SELECT count(*) FROM {{all_lines}} l
        WHERE l.application_number = h.application_number AND l.funding_year = h.funding_year
    ) AS line_items
FROM {{staged_headers}} h
