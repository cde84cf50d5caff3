WITH report_rows(report, position, content) AS (
    SELECT 'volume_by_year', row_number() OVER (ORDER BY funding_year DESC NULLS LAST), to_json(r)
    FROM {{volume_by_year}} r
    UNION ALL
    SELECT
        'top_service_types',
        row_number() OVER (ORDER BY request_count DESC, service_type),
        to_json(r)
    FROM {{top_service_types}} r
    UNION ALL
    SELECT 'category_split', row_number() OVER (ORDER BY funding_year DESC), to_json(r)
    FROM {{category_split}} r
    UNION ALL
    SELECT
        'top_states',
        row_number() OVER (ORDER BY application_count DESC, billed_entity_state),
        to_json(r)
    FROM {{top_states}} r
    UNION ALL
    SELECT 'missing_state_audit', 1, to_json(r)
    FROM {{missing_state_audit}} r
    UNION ALL
    SELECT 'amendment_rate', row_number() OVER (ORDER BY funding_year DESC NULLS LAST), to_json(r)
    FROM {{amendment_rate}} r
    UNION ALL
    SELECT
        'top_billed_entities',
        row_number() OVER (
            ORDER BY total_line_items DESC, billed_entity_name, billed_entity_state NULLS LAST
        ),
        to_json(r)
    FROM {{top_billed_entities}} r
)
SELECT
    report,
    position::INTEGER AS position,
    cell.key AS field,
    CASE WHEN cell.type = 'VARCHAR' THEN cell.value ->> '$' END AS text_value,
    CASE WHEN cell.type <> 'VARCHAR' THEN (cell.value ->> '$')::DOUBLE END AS number_value
FROM report_rows, json_each(content) cell
