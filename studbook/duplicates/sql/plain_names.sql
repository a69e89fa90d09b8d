SELECT *, trim(regexp_replace(lower(breed_name), '[\s\v\x85\pZ]+', ' ', 'g')) AS name_key
FROM silver_breeds
