SELECT {{line_columns}} FROM {{all_lines}}
