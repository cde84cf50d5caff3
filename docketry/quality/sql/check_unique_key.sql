WITH counts(check_name, duplicate_count) AS (
    SELECT 'raw_basic_pk_uniqueness', count(*) FILTER (copies > 1)
    FROM (SELECT count(*) AS copies FROM raw_basic GROUP BY application_number)
    UNION ALL
    SELECT 'stg_basic_pk_uniqueness', count(*) FILTER (copies > 1)
    FROM (SELECT count(*) AS copies FROM {{staged_headers}} GROUP BY application_number)
)
SELECT *, if(duplicate_count = 0, 'PASS', 'FAIL') AS status FROM counts
