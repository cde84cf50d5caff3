SELECT ben, arg_max(latitude, row_id)::DOUBLE AS lat, arg_max(longitude, row_id)::DOUBLE AS lon
FROM raw_basic
WHERE ben IS NOT NULL AND {{has_valid_coordinates}}
GROUP BY ben
