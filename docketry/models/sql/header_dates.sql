WITH texts AS (
    SELECT
        funding_year,
        regexp_extract(created_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS created,
        regexp_extract(certified_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS certified,
        regexp_extract(allowable_contract_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS signable
    FROM {{staged_headers}}
)
SELECT
    funding_year,
    CASE WHEN created >= '0001' THEN try_cast(created AS DATE) END AS created,
    CASE WHEN certified >= '0001' THEN try_cast(certified AS DATE) END AS certified,
    CASE WHEN signable >= '0001' THEN try_cast(signable AS DATE) END AS signable
FROM texts
