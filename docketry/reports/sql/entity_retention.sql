WITH active AS (
    SELECT
        ben, funding_year,
        min(funding_year) OVER (PARTITION BY ben) AS cohort_year,
        lag(funding_year) OVER (PARTITION BY ben ORDER BY funding_year) AS last_active
    FROM (SELECT DISTINCT ben, funding_year FROM {{staged_headers}})
    WHERE ben IS NOT NULL AND funding_year IS NOT NULL
)
SELECT
    cohort_year, funding_year,
    count(*) AS active_entities,
    cohort_size,
    100 * count(*) / cohort_size AS retention_pct,
    count(*) FILTER (last_active < funding_year - 1) AS returned_entities
FROM active
JOIN (SELECT cohort_year, count(DISTINCT ben) AS cohort_size FROM active GROUP BY ALL)
    USING (cohort_year)
GROUP BY cohort_year, funding_year, cohort_size
