SELECT *
FROM {{parsed_responses}}
QUALIFY row_number() OVER (
    PARTITION BY dataset, resource_id, page_offset ORDER BY records IS NULL, response_id
) = 1
