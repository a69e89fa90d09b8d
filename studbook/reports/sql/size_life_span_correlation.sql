WITH bases(basis, num_pairs, r) AS (
    SELECT 'maxima', count(weight_metric_max_kg + life_span_max_years),
        corr(weight_metric_max_kg, life_span_max_years)
    FROM gold_breeds
    UNION ALL
    SELECT 'midpoints', count(weight_metric_avg_kg + life_span_avg_years),
        corr(weight_metric_avg_kg, life_span_avg_years)
    FROM gold_breeds
)
SELECT basis, num_pairs, if(isnan(r), NULL, r) AS correlation FROM bases
