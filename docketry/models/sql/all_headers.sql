SELECT * REPLACE ({{parsed_year}} AS funding_year) FROM raw_basic
