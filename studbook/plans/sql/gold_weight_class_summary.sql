WITH classes AS (
    SELECT
        weight_class, count(*) AS n,
        sum(round(weight_metric_avg_kg * 10)::HUGEINT) AS kg, count(weight_metric_avg_kg) AS weighed,
        sum(round(life_span_avg_years * 10)::HUGEINT) AS years, count(life_span_avg_years) AS aged
    FROM classed_breeds
    GROUP BY weight_class
)
SELECT
    weight_class,
    n AS num_breeds,
    (2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) / 10 AS pct_of_total,
    (2 * kg + weighed) // (2 * weighed) / 10 AS avg_weight_kg,
    (2 * years + aged) // (2 * aged) / 10 AS avg_life_span_years
FROM classes
