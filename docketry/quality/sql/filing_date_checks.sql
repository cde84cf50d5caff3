SELECT
    funding_year,
    count(*) AS headers,
    count(*) FILTER (created IS NULL OR certified IS NULL OR signable IS NULL) AS missing_dates,
    count(*) FILTER (certified < created) AS certified_before_created,
    count(*) FILTER (signable < certified) AS contract_before_certified,
    median(certified - created) FILTER (certified >= created) AS median_days_to_certify
FROM {{header_dates}}
GROUP BY ALL
