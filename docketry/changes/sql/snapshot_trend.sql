WITH records AS (
    SELECT b.snapshot, e.*
    FROM (SELECT DISTINCT batch_id AS snapshot FROM basic_changes) b
    JOIN (FROM raw_basic UNION ALL BY NAME FROM basic_changes) e
        ON e.batch_id IS NULL OR e.batch_id <= b.snapshot
    QUALIFY row_number() OVER (
        PARTITION BY snapshot, row_id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC
    ) = 1
), staged AS (
    SELECT *
    FROM records
    QUALIFY row_number() OVER (
        PARTITION BY snapshot, application_number ORDER BY {{version_rank}}, row_id DESC
    ) = 1
)
SELECT
    snapshot AS batch_id,
    {{parsed_year}} AS funding_year,
    count(*) AS headers,
    count(*) FILTER (form_version = 'Current') AS current_headers,
    count(*) FILTER (staged.batch_id = snapshot) AS from_this_batch
FROM staged
GROUP BY 1, 2
