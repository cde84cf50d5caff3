SELECT
    dataset, delivery_id, batch_id, row_id,
    CASE
        WHEN coalesce(trim(application_number, ' '), '') = '' THEN 'missing_application'
        WHEN coalesce(funding_year, '') = '' THEN 'missing_year'
        WHEN {{parsed_year}} IS NULL THEN 'malformed_year'
    END AS reason,
    application_number, funding_year
FROM {{all_deliveries}}
WHERE reason IS NOT NULL
