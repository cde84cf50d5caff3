-- Every recorded request past a mark, with the try that decides it and its new records.
WITH responses AS (
    WITH feed_pages AS (FROM id_pages WHERE dataset IN ('basic', 'services'))
    FROM {{parsed_responses}}
), tries AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY dataset, resource_id, run_number, after_id ORDER BY response_id
        ) AS try_number,
        coalesce(http_status NOT IN (200, 429, 500, 502, 503, 504), false) AS is_refusal
    FROM responses
    QUALIFY try_number <= 5
), decided AS (
    SELECT
        *,
        list_transform(records, lambda r: CASE
            WHEN regexp_full_match(r ->> '$.":id"', '[0-9]{1,18}') THEN (r ->> '$.":id"')::BIGINT
        END) AS ids
    FROM tries
    QUALIFY row_number() OVER (
        PARTITION BY dataset, resource_id, run_number, after_id
        ORDER BY CASE WHEN records IS NOT NULL OR is_refusal THEN try_number END, try_number DESC
    ) = 1
)
SELECT
    dataset, resource_id, run_number, after_id,
    coalesce(len(records), 0) AS fetched,
    greatest(after_id, list_max(ids)) AS mark,
    list_transform(
        list_distinct(list_filter(ids, lambda id: id > after_id)),
        lambda id: {'row_id': id, 'record': records[list_position(ids, id)]}
    ) AS new_records,
    CASE
        WHEN records IS NULL THEN
            CASE WHEN is_refusal THEN 'refused' ELSE if(try_number = 5, 'gave_up', 'incomplete') END
        WHEN fetched < page_limit OR mark = after_id THEN 'complete'
        ELSE 'goes_on'
    END AS outcome
FROM decided
