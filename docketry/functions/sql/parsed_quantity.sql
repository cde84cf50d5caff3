CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?') THEN quantity::DOUBLE END
