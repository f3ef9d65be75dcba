list_transform([@iso_millis($input)], lambda ms:
    CASE WHEN year(epoch_ms(ms)) BETWEEN 1970 AND 2105 THEN timezone('UTC', epoch_ms(ms)) END
)[1]
