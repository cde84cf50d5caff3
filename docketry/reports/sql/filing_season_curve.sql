WITH daily AS (
    SELECT funding_year, certified AS certified_date, count(*) AS filings
    FROM {{header_dates}}
    WHERE certified IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    (sum(o.filings) FILTER (d.certified_date - o.certified_date BETWEEN 0 AND 6))::BIGINT
        AS last_7_days,
    (sum(o.filings) FILTER (o.certified_date <= d.certified_date))::BIGINT AS to_date,
    100 * to_date / sum(o.filings) AS to_date_pct
FROM daily d
JOIN daily o USING (funding_year)
GROUP BY d.funding_year, d.certified_date, d.filings
