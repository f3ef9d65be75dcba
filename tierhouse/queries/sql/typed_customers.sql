SELECT
    coalesce(@id_or_null(customer_id), 0) AS customer_id,
    trim(email, ' ') AS email,
    upper(replace(trim(country_code, ' '), 'ß', 'SS')) AS country_code,
    @timestamp_or_null(created_at) AS created_at,
    @date_or_null(signup_date) AS signup_date,
    loaded_at,
    row_number() OVER (
        ORDER BY r.loaded_at, r.customer_id, r.email, r.country_code, r.created_at, r.signup_date
    ) AS height
FROM $input AS r
