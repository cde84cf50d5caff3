SELECT {{header_columns}} FROM {{loaded_headers}}
