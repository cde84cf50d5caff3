WITH stored AS (
    SELECT 'basic' AS dataset, max(row_id) AS mark, count(*) AS size FROM raw_basic
    UNION ALL
    SELECT 'services', max(row_id), count(*) FROM raw_services
), deliveries AS {{all_deliveries}}, marks AS (
    SELECT
        b.dataset, b.batch_id, s.size,
        greatest(
            s.mark,
            (
                SELECT max(row_id) FROM deliveries d
                WHERE d.dataset = b.dataset AND d.batch_id < b.batch_id
            )
        ) AS mark
    FROM (SELECT DISTINCT dataset, batch_id FROM deliveries) b
    JOIN stored s USING (dataset)
), batches AS (
    SELECT
        dataset, batch_id, size,
        count(*) AS delivered,
        count(DISTINCT row_id) FILTER (mark IS NULL OR row_id > mark) AS appended,
        max(greatest(row_id, mark)) AS mark_after
    FROM deliveries
    JOIN marks USING (dataset, batch_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (size),
    (size + sum(appended) OVER (PARTITION BY dataset ORDER BY batch_id))::BIGINT AS rows_after
FROM batches
