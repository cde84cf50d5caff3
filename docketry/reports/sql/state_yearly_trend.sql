WITH headers AS (
    SELECT billed_entity_state, funding_year, application_number
    FROM {{staged_headers}}
    WHERE application_number IS NOT NULL
        AND funding_year IS NOT NULL
        AND billed_entity_state IS NOT NULL
), grid AS (
    SELECT billed_entity_state, funding_year, count(application_number) AS applications
    FROM (SELECT DISTINCT billed_entity_state FROM headers)
    CROSS JOIN (SELECT DISTINCT funding_year FROM headers)
    LEFT JOIN headers USING (billed_entity_state, funding_year)
    GROUP BY ALL
)
SELECT
    g.*,
    p.applications AS previous_applications,
    100 * (g.applications - p.applications) / nullif(p.applications, 0) AS growth_pct,
    (rank() OVER (PARTITION BY g.funding_year ORDER BY g.applications DESC))::INTEGER AS state_rank
FROM grid g
LEFT JOIN grid p
    ON p.billed_entity_state = g.billed_entity_state AND p.funding_year = g.funding_year - 1
