CASE WHEN json_valid($input) AND regexp_matches($input, '^\s*\{') THEN $input::JSON END
