SELECT
    table_name, funding_year,
    count(*) AS row_count,
    count(DISTINCT application_number) AS applications
FROM (
    SELECT 'stg_basic' AS table_name, funding_year, application_number FROM {{staged_headers}}
    UNION ALL SELECT 'stg_services', funding_year, application_number FROM {{all_lines}}
    UNION ALL SELECT 'mart', funding_year, application_number FROM {{build_mart}}
)
GROUP BY ALL
