-- The requests that the runs really make, one after the other from mark 0.
WITH RECURSIVE requests AS MATERIALIZED {{id_requests}},
steps AS MATERIALIZED (SELECT * EXCLUDE (new_records) FROM requests),
runs AS MATERIALIZED (
    SELECT
        *, lead(run_number) OVER (PARTITION BY dataset, resource_id ORDER BY run_number) AS next_run
    FROM (SELECT DISTINCT dataset, resource_id, run_number FROM steps)
), asked AS (
    SELECT dataset, resource_id, min(run_number) AS run_number, 0::BIGINT AS after_id
    FROM runs GROUP BY ALL
    UNION ALL
    SELECT
        dataset, resource_id,
        CASE WHEN outcome = 'goes_on' THEN run_number ELSE next_run END,
        coalesce(mark, after_id)
    FROM asked
    JOIN runs USING (dataset, resource_id, run_number)
    LEFT JOIN steps USING (dataset, resource_id, run_number, after_id)
)
SELECT
    dataset, resource_id, run_number, new_records,
    coalesce(fetched, 0) AS fetched,
    coalesce(mark, after_id) AS mark,
    coalesce(outcome, 'incomplete') AS outcome
FROM asked
LEFT JOIN requests USING (dataset, resource_id, run_number, after_id)
WHERE run_number IS NOT NULL
