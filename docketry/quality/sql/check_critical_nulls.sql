SELECT
    'critical_nulls' AS check_name,
    count(*) - count(application_number) AS null_application_numbers,
    count(*) - count(funding_year) AS null_funding_years,
    if(count(*) > 0 AND null_application_numbers + null_funding_years = 0, 'PASS', 'FAIL') AS status
FROM {{staged_headers}}
