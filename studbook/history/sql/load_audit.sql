WITH stored AS (
    SELECT load_id, count(*) AS copies, count(DISTINCT raw_row_id) AS originals, count(DISTINCT id) AS ids
    FROM breed_history
    GROUP BY load_id
),
logged AS (
    SELECT *, (epoch_us(started_at) - lag(epoch_us(started_at)) OVER (ORDER BY load_id)) / 3600e6 AS hours
    FROM load_runs
),
loads AS (SELECT * FROM stored FULL JOIN logged USING (load_id))
SELECT
    load_id, run_status,
    coalesce(copies, 0) AS num_rows, coalesce(originals, 0) AS num_distinct_rows, coalesce(ids, 0) AS num_ids,
    hours AS hours_since_previous,
    CASE
        WHEN started_at IS NULL THEN 'unlogged'
        WHEN copies IS NULL THEN 'empty'
        WHEN ids < (SELECT max(ids) / 2 FROM stored WHERE stored.load_id < loads.load_id) THEN 'short'
        ELSE 'ok' END AS verdict
FROM loads
