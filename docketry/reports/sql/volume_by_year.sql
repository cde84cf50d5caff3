SELECT
    funding_year,
    count(application_number) AS unique_applications,
    (200 * sum(line_items) + count(*)) // (2 * count(*)) / 100 AS avg_line_items_per_application
FROM {{headers_with_line_counts}}
GROUP BY ALL
ORDER BY funding_year DESC NULLS LAST
