SELECT dataset, record, funding_year AS year_text, {{parsed_year}} AS year_number
FROM (SELECT dataset, record, record ->> 'funding_year' AS funding_year FROM {{feed_records}})
