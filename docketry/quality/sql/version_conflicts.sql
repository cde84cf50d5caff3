WITH records AS (
    SELECT
        application_number,
        {{parsed_year}} AS year_number,
        [{{header_columns}}] AS content,
        {{version_rank}} AS own_rank,
        min({{version_rank}}) OVER (PARTITION BY application_number) AS best_rank
    FROM (SELECT DISTINCT * FROM raw_basic WHERE application_number IS NOT NULL)
)
SELECT
    application_number,
    count(*) AS records,
    best_rank,
    count(*) FILTER (own_rank = best_rank) AS tied_records,
    count(DISTINCT content) FILTER (own_rank = best_rank) AS tied_contents,
    count(DISTINCT year_number) AS years
FROM records
GROUP BY ALL
HAVING tied_records > 1 OR years > 1
