SELECT application_number, funding_year, count(*) AS header_rows
FROM {{all_headers}}
WHERE application_number IS NOT NULL AND funding_year IS NOT NULL
GROUP BY ALL
HAVING bool_or(form_version = 'Original') AND bool_or(form_version = 'Current')
