SELECT
    delivery_id, application_number, funding_year, service_type,
    h.row_id IS NOT NULL AS matched,
    billed_entity_name, billed_entity_state, applicant_type
FROM (SELECT * REPLACE ({{parsed_year}} AS funding_year) FROM service_changes)
LEFT JOIN {{staged_headers}} h USING (application_number, funding_year)
