SELECT * REPLACE ({{parsed_year}} AS funding_year) FROM {{feed_lines}} WHERE {{parsed_year}} >= 2024
