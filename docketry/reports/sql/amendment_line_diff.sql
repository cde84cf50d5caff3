WITH copies AS (
    SELECT
        * EXCLUDE (row_id, form_version),
        count(*) FILTER (form_version = 'Original') AS earlier,
        count(*) FILTER (form_version = 'Current') AS later
    FROM {{all_lines}}
    GROUP BY ALL
)
SELECT
    application_number, funding_year,
    coalesce(sum(earlier), 0)::BIGINT AS original_lines,
    coalesce(sum(later), 0)::BIGINT AS current_lines,
    coalesce(sum(least(earlier, later)), 0)::BIGINT AS kept_lines,
    original_lines - kept_lines AS removed_lines,
    current_lines - kept_lines AS added_lines
FROM {{amended_filings}}
LEFT JOIN copies USING (application_number, funding_year)
GROUP BY application_number, funding_year
