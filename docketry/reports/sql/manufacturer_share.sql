WITH branded AS (
    SELECT * REPLACE (
        translate(
            trim(manufacturer, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS manufacturer
    )
    FROM {{matched_lines}}
)
SELECT
    funding_year, service_type, manufacturer,
    count(*) AS line_items,
    count(DISTINCT application_number) AS applications,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY funding_year, service_type) AS share_pct
FROM branded
WHERE manufacturer <> '' AND service_type IS NOT NULL
GROUP BY funding_year, service_type, manufacturer
