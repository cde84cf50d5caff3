SELECT
    dataset, batch_id,
    count(*) FILTER (coalesce(funding_year, '') = '') AS missing_year,
    count(*) FILTER (funding_year <> '' AND {{parsed_year}} IS NULL) AS malformed_year,
    count(*) FILTER ({{parsed_year}} < 2024) AS below_floor,
    count(*) FILTER ({{parsed_year}} >= 2024) AS at_or_above,
    malformed_year = 0 AS accepted,
    CASE WHEN accepted THEN at_or_above ELSE 0 END AS passed_on
FROM {{all_deliveries}}
GROUP BY dataset, batch_id
