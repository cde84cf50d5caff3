SELECT max(funding_year) FROM {{staged_headers}}
