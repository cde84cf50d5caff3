WITH cells(funding_year, column_name, cell) AS (
    SELECT
        funding_year,
        unnest(['service_category', 'service_type', 'function', 'manufacturer']),
        unnest([service_category, service_type, function, manufacturer])
    FROM {{all_lines}}
    WHERE funding_year IS NOT NULL
), shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY funding_year, column_name) AS share
    FROM cells
    GROUP BY funding_year, column_name, cell
), paired AS (
    SELECT
        coalesce(y.column_name, p.column_name) AS column_name,
        coalesce(y.funding_year, p.funding_year + 1) AS funding_year,
        y.share,
        p.share AS previous_share
    FROM shares y
    FULL JOIN shares p
        ON p.column_name = y.column_name
        AND p.funding_year + 1 = y.funding_year
        AND p.cell IS NOT DISTINCT FROM y.cell
)
SELECT
    column_name, funding_year,
    sum(abs(coalesce(share, 0) - coalesce(previous_share, 0))) / 2 AS distance,
    count(*) - count(previous_share) AS new_values,
    count(*) - count(share) AS lost_values
FROM paired
GROUP BY ALL
HAVING count(share) > 0 AND count(previous_share) > 0
