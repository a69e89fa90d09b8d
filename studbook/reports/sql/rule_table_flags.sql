SELECT flag_name, id, breed_name
FROM flag_rules JOIN silver_breeds ON temperament_list && any_of
WHERE (temperament_list && none_of) IS NOT TRUE
    AND (max_weight_kg IS NULL OR weight_metric_max_kg <= max_weight_kg)
