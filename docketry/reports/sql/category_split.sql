WITH counts AS (
    SELECT
        funding_year,
        count(*) FILTER (service_category = 'Category 1') AS one,
        count(*) FILTER (service_category = 'Category 2') AS two
    FROM {{matched_lines}}
    GROUP BY ALL
)
SELECT
    funding_year,
    one AS category_one_count,
    two AS category_two_count,
    (20000 * one + one + two) // (2 * (one + two)) / 100 AS category_one_pct,
    (20000 * two + one + two) // (2 * (one + two)) / 100 AS category_two_pct
FROM counts
WHERE one + two > 0
ORDER BY funding_year DESC
