WITH located AS {{entity_locations}}, pairs AS (
    SELECT a.ben, b.ben AS neighbour_ben, {{haversine_km}} AS distance_km
    FROM located a
    JOIN located b ON b.lat BETWEEN a.lat - 0.25 AND a.lat + 0.25 AND a.ben <> b.ben
    WHERE distance_km <= 25
)
SELECT
    ben,
    (row_number() OVER (PARTITION BY ben ORDER BY distance_km, neighbour_ben))::INTEGER AS place,
    neighbour_ben, distance_km
FROM pairs
QUALIFY place <= 5
