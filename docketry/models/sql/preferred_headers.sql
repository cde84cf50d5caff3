SELECT *
FROM raw_basic
QUALIFY row_number() OVER (
    PARTITION BY application_number ORDER BY {{version_rank}}, row_id DESC
) = 1
