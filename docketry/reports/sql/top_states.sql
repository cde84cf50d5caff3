SELECT billed_entity_state, count(application_number) AS application_count
FROM {{staged_headers}}
GROUP BY ALL
HAVING billed_entity_state IS NOT NULL
ORDER BY application_count DESC, billed_entity_state
LIMIT 10
