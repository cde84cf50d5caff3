SELECT
    h.application_number, h.funding_year, form_nickname, f470_status, billed_entity_name,
    billed_entity_state, applicant_type, organization_type, latitude, longitude,
    number_of_eligible_entities, h.form_version,
    service_category, service_type, function, entities, quantity, unit, manufacturer
FROM {{staged_headers}} h
LEFT JOIN {{all_lines}} l USING (application_number, funding_year)
