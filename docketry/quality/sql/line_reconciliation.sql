SELECT
    l.funding_year,
    count(*) AS raw_lines,
    count(*) - count(h.row_id) AS orphan_lines,
    count(h.row_id) FILTER (l.form_version IS NOT DISTINCT FROM h.form_version)
        AS same_version_lines,
    count(h.row_id) FILTER (l.form_version IS DISTINCT FROM h.form_version) AS other_version_lines,
    (20000 * other_version_lines + same_version_lines) // (2 * nullif(same_version_lines, 0)) / 100
        AS inflation_pct
FROM {{all_lines}} l
LEFT JOIN {{staged_headers}} h USING (application_number, funding_year)
GROUP BY l.funding_year
