SELECT id, breed_name FROM silver_breeds WHERE temperament IS NULL
