WITH counts AS (SELECT form_version, count(*) AS n FROM raw_basic GROUP BY ALL)
SELECT
    'form_version_distribution' AS check_name,
    form_version,
    n AS "count",
    (20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) / 100 AS percentage
FROM counts
ORDER BY n DESC, form_version NULLS LAST
