SELECT
    resource_id, page_offset, place,
    application_number, funding_year, form_version, billed_entity_state, website_url
FROM {{feed_headers}}
