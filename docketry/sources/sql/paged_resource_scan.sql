WITH RECURSIVE tries AS (
    SELECT
        * EXCLUDE (records),
        len(records) AS records,
        row_number() OVER (PARTITION BY dataset, resource_id, page_offset ORDER BY response_id)
            AS attempt
    FROM {{parsed_responses}}
), walk AS (
    -- One row per request, holding what it brought and what is to be requested next.
    SELECT DISTINCT
        dataset, resource_id, 0::BIGINT AS page_offset, 1::BIGINT AS attempt,
        NULL::VARCHAR AS outcome, NULL::BIGINT AS records, NULL::BIGINT AS attempt_used
    FROM feed_pages
    UNION ALL
    SELECT
        w.dataset,
        w.resource_id,
        w.page_offset + CASE WHEN t.page_limit BETWEEN 1 AND t.records THEN t.page_limit ELSE 0 END,
        CASE WHEN t.records IS NULL THEN w.attempt + 1 ELSE 1 END,
        CASE
            WHEN t.response_id IS NULL THEN 'incomplete'
            WHEN t.page_limit BETWEEN 1 AND t.records THEN NULL
            WHEN t.records IS NOT NULL THEN 'complete'
            WHEN t.http_status NOT IN (200, 429, 500, 502, 503, 504) THEN 'refused'
            WHEN w.attempt = 5 THEN 'gave_up'
        END,
        t.records,
        t.attempt
    FROM walk w
    LEFT JOIN tries t USING (dataset, resource_id, page_offset, attempt)
    WHERE w.outcome IS NULL
)
SELECT
    dataset, resource_id,
    max(outcome) AS outcome,
    max(page_offset) AS last_offset,
    count(records) AS pages,
    coalesce(sum(records), 0)::BIGINT AS records,
    count(attempt_used) AS tries,
    coalesce(sum([0, 1, 2, 4, 8][attempt_used]), 0)::BIGINT AS wait_seconds
FROM walk
GROUP BY dataset, resource_id
