SELECT
    {{line_columns}},
    count(*) AS copies,
    count(DISTINCT row_id) AS records,
    copies - records AS refetched
FROM raw_services
GROUP BY {{line_columns}}
HAVING copies > 1
