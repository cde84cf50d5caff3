SELECT dataset FROM {{read_pages}} WHERE records IS NULL
UNION
SELECT dataset FROM {{fetched_years}} WHERE year_text <> '' AND year_number IS NULL
