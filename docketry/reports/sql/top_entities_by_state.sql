SELECT
    funding_year, billed_entity_state,
    (row_number() OVER (
        PARTITION BY funding_year, billed_entity_state ORDER BY sum(line_items) DESC, ben
    ))::INTEGER AS place,
    ben,
    first(billed_entity_name ORDER BY row_id DESC) AS billed_entity_name,
    count(*) AS headers,
    sum(line_items)::BIGINT AS line_items
FROM {{headers_with_line_counts}}
WHERE funding_year IS NOT NULL AND billed_entity_state IS NOT NULL AND ben IS NOT NULL
GROUP BY funding_year, billed_entity_state, ben
QUALIFY place <= 3
