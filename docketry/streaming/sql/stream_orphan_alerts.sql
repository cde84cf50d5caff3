SELECT delivery_id, row_id, application_number, updated_at
FROM service_changes l
WHERE NOT EXISTS (FROM raw_basic h WHERE h.application_number = l.application_number)
    AND NOT EXISTS (
        FROM basic_changes h
        WHERE h.application_number = l.application_number
            AND abs(epoch_us(h.updated_at) - epoch_us(l.updated_at)) <= 86400000000
    )
