WITH checks(position, check_name, violations, status) AS (
    SELECT 1, * FROM {{check_unique_key}} WHERE check_name = 'stg_basic_pk_uniqueness'
    UNION ALL
    SELECT 2, * FROM {{check_orphan_lines}}
    UNION ALL
    SELECT 3, check_name, null_application_numbers + null_funding_years, status
    FROM {{check_critical_nulls}}
)
SELECT check_name, violations, status, bool_and(status = 'PASS') OVER () AS gate_passed
FROM checks
ORDER BY position
