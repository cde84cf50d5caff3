SELECT
    group_ben,
    count(DISTINCT ben) AS filing_entities,
    count(*) AS headers,
    sum(line_items)::BIGINT AS line_items
FROM {{headers_with_line_counts}}
JOIN {{resolve_entities}} USING (ben)
WHERE funding_year = {{latest_year}}
GROUP BY group_ben
ORDER BY 4 DESC, group_ben
LIMIT 10
