SELECT breed_id, breed_name, unnest(temperament_list) AS trait FROM gold_breeds
