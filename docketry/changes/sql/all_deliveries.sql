SELECT 'basic' AS dataset, delivery_id, batch_id, row_id, application_number, funding_year
FROM basic_changes
UNION ALL
SELECT 'services', delivery_id, batch_id, row_id, application_number, funding_year
FROM service_changes
