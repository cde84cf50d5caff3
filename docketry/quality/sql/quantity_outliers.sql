WITH lines AS (
    SELECT DISTINCT row_id, application_number, function, unit, {{parsed_quantity}} AS quantity
    FROM raw_services
    WHERE {{parsed_quantity}} IS NOT NULL
), quartiles AS (
    SELECT
        function, unit,
        list_sort(list(quantity))[(count(*) + 3) // 4] AS q1,
        list_sort(list(quantity))[(3 * count(*) + 3) // 4] AS q3
    FROM lines
    GROUP BY function, unit
)
SELECT
    l.*, q1, q3,
    CASE
        WHEN quantity < q1 - 3 * (q3 - q1) THEN 'low'
        WHEN quantity > q3 + 3 * (q3 - q1) THEN 'high'
    END AS side
FROM lines l
JOIN quartiles q
    ON l.function IS NOT DISTINCT FROM q.function AND l.unit IS NOT DISTINCT FROM q.unit
WHERE side IS NOT NULL
