WITH cells(funding_year, column_name, cell) AS (
    SELECT {{parsed_year}}, unnest(json_keys('{{header_shape}}')), unnest([{{header_columns}}])
    FROM raw_basic
), yearly AS (
    SELECT
        funding_year, column_name,
        count(*) AS row_count,
        count(*) FILTER (coalesce(trim(cell, ' '), '') = '') AS missing,
        100 * missing / row_count AS missing_pct
    FROM cells
    WHERE funding_year IS NOT NULL
    GROUP BY funding_year, column_name
)
SELECT
    y.*,
    p.missing_pct AS previous_pct,
    coalesce(
        20 * abs(y.missing * p.row_count - p.missing * y.row_count) > y.row_count * p.row_count,
        false
    ) AS alert
FROM yearly y
LEFT JOIN yearly p ON p.column_name = y.column_name AND p.funding_year = y.funding_year - 1
