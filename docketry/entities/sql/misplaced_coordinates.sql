WITH located AS (
    SELECT
        application_number, billed_entity_state, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
    FROM {{staged_headers}}
    WHERE {{has_valid_coordinates}}
), centres AS (
    SELECT billed_entity_state, median(lat) AS lat, median(lon) AS lon FROM located GROUP BY ALL
)
SELECT
    application_number, billed_entity_state,
    a.lat AS latitude, a.lon AS longitude,
    b.lat AS centre_lat, b.lon AS centre_lon,
    {{haversine_km}} AS distance_km
FROM located a
JOIN centres b USING (billed_entity_state)
WHERE distance_km > 600
