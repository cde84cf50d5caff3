WITH RECURSIVE requests AS (
    SELECT DISTINCT application_number, function
    FROM raw_services
    WHERE application_number IS NOT NULL AND function IS NOT NULL
), rated AS (
    SELECT
        *,
        count(DISTINCT application_number) OVER () AS total,
        count(*) OVER (PARTITION BY function) / total AS own_support
    FROM requests
), subsets AS (
    SELECT application_number, total, [function] AS members, own_support AS expected FROM rated
    UNION ALL
    SELECT application_number, s.total, list_append(members, function), expected * own_support
    FROM subsets s
    JOIN rated USING (application_number)
    WHERE function > members[-1] AND len(members) < 4
)
SELECT
    array_to_string(members, ' | ') AS functions,
    len(members)::INTEGER AS size,
    count(*) AS baskets,
    count(*) / total AS support,
    count(*) / total / max(expected) AS lift
FROM subsets
WHERE len(members) > 1
GROUP BY members, total
HAVING 20 * count(*) >= total
