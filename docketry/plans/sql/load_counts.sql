-- The audit rows of both loads, without the time at which each ended.
WITH fetched AS (
    SELECT
        dataset, year_text, year_number,
        year_number >= 2024 AND dataset NOT IN {{refused_datasets}} AS is_added
    FROM {{fetched_years}}
), stored AS (
    SELECT 'basic' AS dataset, funding_year FROM {{all_headers}}
    UNION ALL
    SELECT 'services', funding_year FROM {{all_lines}}
), loads AS (
    SELECT
        d.dataset,
        count(f.dataset) AS fetched,
        count(f.dataset) FILTER (coalesce(year_text, '') = '') AS missing_year,
        count(*) FILTER (year_number < 2024) AS below_floor,
        count(*) FILTER (is_added) AS rows_added,
        coalesce(list_sort(list(DISTINCT year_number) FILTER (is_added)), []) AS years
    FROM (VALUES ('basic'), ('services')) d(dataset)
    LEFT JOIN fetched f ON f.dataset = d.dataset
    GROUP BY ALL
), removals AS (
    SELECT
        l.*,
        count(s.dataset) AS rows_before,
        count(*) FILTER (list_contains(years, s.funding_year)) AS rows_removed
    FROM loads l
    LEFT JOIN stored s ON s.dataset = l.dataset
    GROUP BY ALL
)
SELECT
    dataset,
    CASE WHEN dataset IN {{refused_datasets}} THEN 'refused' ELSE 'loaded' END AS status,
    fetched, missing_year, below_floor, rows_added, rows_removed,
    coalesce(array_to_string(years, ','), '') AS years_replaced,
    rows_before - rows_removed + rows_added AS rows_after
FROM removals
