CASE
    WHEN regexp_full_match($input, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN coalesce(try_cast($input AS DOUBLE), if($input LIKE '-%', '-inf', 'inf')::DOUBLE)
    WHEN regexp_full_match($input, '(?i)[+-]?inf(inity)?')
        THEN if($input LIKE '-%', '-inf', 'inf')::DOUBLE
    WHEN regexp_full_match($input, '(?i)[+-]?nan') THEN 'nan'::DOUBLE
END
