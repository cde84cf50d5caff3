SELECT
    dataset, resource_id, page_offset,
    (generate_subscripts(records, 1) - 1)::INTEGER AS place,
    unnest(records) AS record
FROM {{read_pages}}
