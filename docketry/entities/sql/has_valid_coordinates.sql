CASE
    WHEN regexp_full_match(latitude || ' ' || longitude, '-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?')
    THEN abs(latitude::DOUBLE) <= 90
        AND abs(longitude::DOUBLE) <= 180
        AND NOT (latitude::DOUBLE = 0 AND longitude::DOUBLE = 0)
END
