SELECT
    breed_group,
    count(*) AS num_rows,
    count(DISTINCT breed_id) AS num_breeds,
    count(DISTINCT breed_id) FILTER (good_for_families) AS family_breeds,
    count(DISTINCT breed_id) FILTER (good_for_apartments) AS apartment_breeds,
    100 * family_breeds / num_breeds AS pct_families,
    100 * apartment_breeds / num_breeds AS pct_apartments,
    avg(life_span_avg_years) FILTER (nth = 1) AS avg_life_span_years
FROM (SELECT *, row_number() OVER (PARTITION BY breed_group, breed_id) AS nth FROM gold_breed_attributes)
GROUP BY breed_group
