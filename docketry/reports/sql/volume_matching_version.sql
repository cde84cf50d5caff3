SELECT
    h.funding_year,
    count(DISTINCT h.application_number) AS unique_applications,
    (200 * count(l.row_id) + count(DISTINCT h.row_id)) // (2 * count(DISTINCT h.row_id)) / 100
        AS avg_line_items_per_application
FROM {{staged_headers}} h
LEFT JOIN {{all_lines}} l
    ON l.application_number = h.application_number
    AND l.funding_year = h.funding_year
    AND l.form_version IS NOT DISTINCT FROM h.form_version
GROUP BY ALL
ORDER BY h.funding_year DESC NULLS LAST
