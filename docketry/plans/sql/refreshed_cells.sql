-- What a refresh reports once the raw tables are loaded.
WITH gate AS (
    SELECT
        *,
        list_position(
            ['stg_basic_pk_uniqueness', 'referential_integrity', 'critical_nulls'], check_name
        ) AS position
    FROM {{quality_gate}}
), sizes(field, size) AS (
    SELECT 'raw_basic', count(*) FROM raw_basic
    UNION ALL SELECT 'raw_services', count(*) FROM raw_services
    UNION ALL SELECT 'stg_basic', count(*) FROM {{staged_headers}}
    UNION ALL SELECT 'stg_services', count(*) FROM {{all_lines}}
    UNION ALL SELECT 'mart', count(*) FROM {{build_mart}}
)
SELECT 'tables' AS report, 1 AS position, field, NULL AS text_value, size::DOUBLE AS number_value
FROM sizes
UNION ALL SELECT 'quality_gate', position, 'check_name', check_name, NULL FROM gate
UNION ALL SELECT 'quality_gate', position, 'violations', NULL, violations FROM gate
UNION ALL SELECT 'quality_gate', position, 'status', status, NULL FROM gate
UNION ALL SELECT * FROM {{run_all_reports}} WHERE (SELECT bool_and(gate_passed) FROM gate)
