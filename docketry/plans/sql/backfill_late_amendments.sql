WITH old_years AS (SELECT * FROM {{feed_headers}} WHERE {{parsed_year}} < 2024)
SELECT
    application_number, funding_year,
    (
        SELECT count(*) FROM {{all_headers}} h
        WHERE h.application_number = fresh.application_number
            AND h.funding_year = fresh.funding_year
    ) AS rows_before,
    header_rows AS rows_after
FROM (WITH raw_basic AS (FROM old_years) FROM {{amended_filings}}) fresh
ANTI JOIN {{amended_filings}} known USING (application_number, funding_year)
