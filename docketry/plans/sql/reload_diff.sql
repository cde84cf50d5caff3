WITH fresh AS (
    SELECT * REPLACE ({{parsed_year}} AS funding_year) FROM {{feed_lines}}
), copies AS (
    SELECT
        {{line_columns}},
        count(*) FILTER (is_stored) AS stored,
        count(*) FILTER (NOT is_stored) AS fetched
    FROM (
        SELECT {{line_columns}}, true AS is_stored FROM {{all_lines}}
        UNION ALL
        SELECT {{line_columns}}, false FROM fresh
    )
    WHERE funding_year IN (SELECT funding_year FROM fresh)
    GROUP BY ALL
)
SELECT
    application_number, funding_year,
    sum(least(stored, fetched))::BIGINT AS rows_kept,
    sum(greatest(stored - fetched, 0))::BIGINT AS rows_removed,
    sum(greatest(fetched - stored, 0))::BIGINT AS rows_added
FROM copies
GROUP BY ALL
HAVING bool_or(stored <> fetched)
