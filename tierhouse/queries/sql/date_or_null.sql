CASE
    WHEN regexp_full_match($input, '\d{4}-\d\d-\d\d') AND $input[:4] BETWEEN '1970' AND '2105'
        THEN try_cast($input AS DATE)
END
