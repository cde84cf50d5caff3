WITH runs AS (
    SELECT
        run_number, dataset, resource_id,
        max(nullif(outcome, 'goes_on')) AS outcome,
        sum(fetched)::BIGINT AS fetched,
        max(mark) AS mark_after
    FROM {{followed_marks}}
    GROUP BY ALL
), kept AS (
    SELECT run_number, dataset, resource_id, count(*) AS records
    FROM {{records_past_marks}}
    GROUP BY ALL
)
SELECT
    run_number, dataset, resource_id, outcome, fetched,
    coalesce(records, 0) AS appended,
    mark_after,
    (sum(appended) OVER (PARTITION BY dataset, resource_id ORDER BY run_number))::BIGINT
        AS rows_after
FROM runs
LEFT JOIN kept USING (run_number, dataset, resource_id)
