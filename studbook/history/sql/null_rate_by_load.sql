WITH rates AS (
    SELECT load_id, column_name, count(*) AS num_rows, count(*) - count(value) AS num_nulls,
        num_nulls / num_rows AS null_rate
    FROM (SELECT DISTINCT * FROM breed_history)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (raw_row_id, load_id))))
    GROUP BY load_id, column_name
)
SELECT
    *,
    lag(null_rate) OVER loads AS previous_rate,
    num_nulls = num_rows AND lag(num_nulls < num_rows, 1, false) OVER loads AS outage
FROM rates
WINDOW loads AS (PARTITION BY column_name ORDER BY load_id)
