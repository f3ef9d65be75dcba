CASE
    WHEN regexp_full_match(
        $input,
        '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?'
            || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
    )
    THEN epoch_ms(try_cast($input[:19] AS TIMESTAMP))
        + rpad(regexp_extract($input, '\.(\d{1,3})', 1), 3, '0')::BIGINT
        - CASE $input[-6] WHEN '+' THEN 60000 WHEN '-' THEN -60000 ELSE 0 END
        * coalesce(try_cast($input[-5:-4] AS INT) * 60 + try_cast($input[-2:] AS INT), 0)
END
