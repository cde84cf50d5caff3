SELECT
    'referential_integrity' AS check_name,
    count(*) AS orphaned_services_count,
    if(count(*) = 0, 'PASS', 'FAIL') AS status
FROM {{all_lines}}
ANTI JOIN {{staged_headers}} USING (application_number, funding_year)
