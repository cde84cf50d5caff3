WITH headers AS {{all_headers}}, orphans AS (
    SELECT application_number, funding_year, count(*) AS orphan_lines
    FROM {{all_lines}}
    ANTI JOIN {{staged_headers}} USING (application_number, funding_year)
    GROUP BY ALL
)
SELECT
    application_number, funding_year,
    CASE
        WHEN application_number IS NULL OR funding_year IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM headers h WHERE h.application_number = o.application_number)
            THEN 'no_header'
        WHEN EXISTS (
            FROM headers h
            WHERE h.application_number = o.application_number AND h.funding_year = o.funding_year
        ) THEN 'header_lost_in_staging'
        ELSE 'year_mismatch'
    END AS reason,
    orphan_lines
FROM orphans o
