WITH lines AS (
    SELECT * FROM {{matched_lines}}
    WHERE billed_entity_state IS NOT NULL AND service_type IS NOT NULL
), points AS (
    SELECT billed_entity_state, service_type, funding_year, count(row_id) AS n
    FROM (SELECT DISTINCT billed_entity_state, service_type FROM lines)
    CROSS JOIN (SELECT DISTINCT funding_year FROM {{staged_headers}} WHERE funding_year IS NOT NULL)
    LEFT JOIN lines USING (billed_entity_state, service_type, funding_year)
    GROUP BY ALL
)
SELECT
    billed_entity_state, service_type,
    sum(n)::BIGINT AS total_lines,
    if(count(*) > 1, regr_slope(n, funding_year), 0) AS slope,
    max(funding_year) + 1 AS forecast_year,
    greatest(0, avg(n) + slope * (forecast_year - avg(funding_year))) AS forecast_lines
FROM points
GROUP BY billed_entity_state, service_type
