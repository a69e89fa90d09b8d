WITH members AS (
    UNPIVOT (
        SELECT memberships.*, weight_metric_avg_kg, life_span_avg_years
        FROM gold_breed_groups AS memberships JOIN gold_breeds USING (breed_name)
    ) ON weight_metric_avg_kg, life_span_avg_years INTO NAME measure VALUE value
),
quartiles AS (
    SELECT
        breed_group, measure,
        list(value ORDER BY value)[ceil(count(*) / 4)::INT] AS q1,
        list(value ORDER BY value)[ceil(3 * count(*) / 4)::INT] AS q3
    FROM members
    GROUP BY ALL
)
SELECT breed_group, measure, breed_id, breed_name, value, q1, q3
FROM members JOIN quartiles USING (breed_group, measure)
WHERE 2 * round(10 * value) NOT BETWEEN 5 * round(10 * q1) - 3 * round(10 * q3)
    AND 5 * round(10 * q3) - 3 * round(10 * q1)
