SELECT
    dataset,
    date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
    count(*) AS requests,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS no_response,
    count(*) FILTER (http_status NOT IN (200, 429)) AS http_errors,
    count(*) FILTER (http_status = 200 AND records IS NULL) AS bad_bodies,
    (20000 * count(*) FILTER (records IS NULL) + count(*)) // (2 * count(*)) / 100 AS error_pct,
    list_sort(list(elapsed_ms))[(50 * count(*) + 99) // 100] AS median_ms,
    list_sort(list(elapsed_ms))[(95 * count(*) + 99) // 100] AS p95_ms
FROM {{parsed_responses}}
GROUP BY 1, 2
