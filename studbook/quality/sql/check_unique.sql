WITH tested(relation, column_name, value) AS (
    SELECT 'silver_breeds', 'id', id FROM silver_breeds
    UNION ALL SELECT 'silver_breeds', 'breed_name', breed_name FROM silver_breeds
    UNION ALL SELECT 'gold_breeds', 'breed_id', breed_id FROM gold_breeds
    UNION ALL SELECT 'gold_breeds', 'breed_name', breed_name FROM gold_breeds
    UNION ALL SELECT 'gold_breeds_excluded', 'id', id FROM gold_breeds_excluded
    UNION ALL SELECT 'breed_records', 'id', id FROM breed_records
)
SELECT
    *, count(*) AS num_rows,
    if(relation = 'silver_breeds' AND column_name = 'breed_name', 'warn', 'error') AS severity
FROM tested
WHERE value IS NOT NULL
GROUP BY ALL
HAVING num_rows > 1
