CASE WHEN regexp_full_match(funding_year, ' *[0-9]{1,9} *') THEN funding_year::INTEGER END
