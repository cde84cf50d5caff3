SELECT {{header_columns}} FROM {{staged_headers}}
