SELECT
    grouping(funding_year, billed_entity_state, applicant_type, service_category)::INTEGER
        AS rolled_up,
    funding_year, billed_entity_state, applicant_type, service_category,
    count(l.row_id) AS line_items,
    count(DISTINCT application_number) AS applications
FROM {{staged_headers}} h
LEFT JOIN {{all_lines}} l USING (application_number, funding_year)
GROUP BY CUBE (funding_year, billed_entity_state, applicant_type, service_category)
HAVING count(*) > 0
