SELECT
    make_timestamp(epoch_us(updated_at))::DATE AS change_date,
    service_category,
    count(*) AS deliveries,
    count(*) FILTER (delay_seconds > 192 * 3600) AS late_deliveries,
    floor(max(delay_seconds))::BIGINT AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(fetched_at) - epoch_us(updated_at)) / 1e6 AS delay_seconds
    FROM service_changes
)
GROUP BY ALL
