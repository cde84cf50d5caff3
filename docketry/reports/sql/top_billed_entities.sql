SELECT billed_entity_name, billed_entity_state, count(service_type) AS total_line_items
FROM {{latest_year_slice}}
GROUP BY ALL
HAVING billed_entity_name IS NOT NULL
ORDER BY total_line_items DESC, billed_entity_name, billed_entity_state NULLS LAST
LIMIT 10
