SELECT DISTINCT row_id, updated_at, {{line_columns}} FROM service_changes
