SELECT
    rank() OVER (ORDER BY life_span_min_years + life_span_max_years DESC, life_span_max_years DESC,
        breed_name)::INT AS place,
    breed_name, breed_group, life_span_min_years, life_span_max_years,
    list_avg([life_span_min_years, life_span_max_years]) AS predicted_life_span_years
FROM gold_breeds
WHERE life_span_min_years + life_span_max_years IS NOT NULL
QUALIFY place <= 10
