CASE WHEN regexp_full_match($input, '\+?[0-9]+') THEN try_cast($input AS BIGINT) END
