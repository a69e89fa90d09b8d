SELECT stray.*, min(allowed_value) AS suggestion
FROM check_accepted_values AS stray
JOIN allowed_values AS allowed
    ON allowed.column_name = stray.column_name
    AND regexp_extract_all(lower(allowed_value), '[\pL\pN]') = regexp_extract_all(lower(value), '[\pL\pN]')
WHERE regexp_matches(value, '[\pL\pN]')
GROUP BY ALL
