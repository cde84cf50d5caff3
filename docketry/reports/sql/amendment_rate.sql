WITH filings AS (
    SELECT application_number, funding_year, list(form_version) AS versions
    FROM {{all_headers}}
    GROUP BY ALL
)
SELECT
    funding_year,
    count(*) AS total_applications,
    count(*) FILTER (list_has_all(versions, ['Original', 'Current'])) AS amended_applications,
    (20000 * amended_applications + count(*)) // (2 * count(*)) / 100 AS amendment_rate_pct
FROM filings
GROUP BY funding_year
ORDER BY funding_year DESC NULLS LAST
