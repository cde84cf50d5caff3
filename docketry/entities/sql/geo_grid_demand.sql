SELECT
    funding_year,
    CASE WHEN {{has_valid_coordinates}} THEN floor(latitude::DOUBLE * 2) / 2 END::DECIMAL(4, 1)
        AS cell_lat,
    CASE WHEN {{has_valid_coordinates}} THEN floor(longitude::DOUBLE * 2) / 2 END::DECIMAL(4, 1)
        AS cell_lon,
    count(*) AS headers,
    count(DISTINCT ben) AS entities,
    sum(line_items)::BIGINT AS line_items
FROM {{headers_with_line_counts}}
GROUP BY ALL
