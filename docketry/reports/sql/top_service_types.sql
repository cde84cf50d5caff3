WITH counts AS (
    SELECT service_type, count(*) AS n
    FROM {{matched_lines}}
    WHERE funding_year = {{latest_year}} AND service_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    service_type,
    n AS request_count,
    (20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) / 100 AS percentage
FROM counts
ORDER BY n DESC, service_type
LIMIT 10
