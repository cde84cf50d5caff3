SELECT
    dataset, resource_id,
    count(*) AS pages,
    count(*) FILTER (records IS NULL) AS unread_pages,
    coalesce(sum(len(records)), 0)::BIGINT AS record_count
FROM {{read_pages}}
GROUP BY ALL
