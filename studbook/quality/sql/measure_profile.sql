WITH summaries AS (
    SELECT struct_pack(
        num_values := count(COLUMNS('.*_(years|kg|cm)$')),
        num_nulls := count(*) - count(COLUMNS('.*_(years|kg|cm)$')),
        min_value := min(COLUMNS('.*_(years|kg|cm)$')::DOUBLE),
        median_value := median(COLUMNS('.*_(years|kg|cm)$')::DOUBLE),
        max_value := max(COLUMNS('.*_(years|kg|cm)$')::DOUBLE)
    ) AS '\0'
    FROM silver_breeds
)
SELECT measure, unnest(summary) FROM (UNPIVOT summaries ON COLUMNS(*) INTO NAME measure VALUE summary)
