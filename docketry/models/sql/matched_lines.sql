SELECT l.*, h.ben, h.billed_entity_state
FROM {{all_lines}} l
JOIN {{staged_headers}} h USING (application_number, funding_year)
