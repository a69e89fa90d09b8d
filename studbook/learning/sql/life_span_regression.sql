WITH sized AS (
    SELECT breed_name, weight_metric_avg_kg AS w, height_metric_max_cm AS h, life_span_avg_years AS y
    FROM gold_breeds
    WHERE w + h IS NOT NULL
),
fit AS (
    SELECT
        var_pop(w) * var_pop(h) - covar_pop(w, h) ** 2 AS determinant,
        (covar_pop(w, y) * var_pop(h) - covar_pop(h, y) * covar_pop(w, h)) / determinant AS years_per_kg,
        (covar_pop(h, y) * var_pop(w) - covar_pop(w, y) * covar_pop(w, h)) / determinant AS years_per_cm,
        avg(y) - years_per_kg * avg(w) - years_per_cm * avg(h) AS intercept
    FROM sized
    WHERE y IS NOT NULL
    HAVING determinant > 1e-12 * var_pop(w) * var_pop(h)
)
SELECT
    breed_name, y AS life_span_avg_years, years_per_kg * w + years_per_cm * h + intercept AS predicted_years,
    years_per_kg, years_per_cm, intercept
FROM sized LEFT JOIN fit ON true
