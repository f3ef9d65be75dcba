list_transform([
    CASE
        WHEN regexp_full_match($input, '\d{4}-\d\d-\d\d') THEN try_strptime($input, '%Y-%m-%d')
        WHEN regexp_full_match($input, '\d{9,10}') THEN epoch_ms(try_cast($input AS BIGINT) * 1000)
        WHEN regexp_full_match($input, '\d{14}') THEN try_strptime($input, '%Y%m%d%H%M%S')
        WHEN regexp_full_match($input, '\d\d/\d\d/\d{4}') THEN try_strptime($input, '%d/%m/%Y')
        WHEN regexp_full_match($input, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime($input, '%d/%m/%Y %H:%M:%S')
        WHEN regexp_full_match($input, '\d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d')
            THEN try_strptime($input, '%d %b %Y %H:%M:%S')
        ELSE date_trunc('second', epoch_ms(@iso_millis($input)))
    END
], lambda ts: CASE WHEN year(ts) BETWEEN 1970 AND 2105 THEN timezone('UTC', ts) END)[1]
