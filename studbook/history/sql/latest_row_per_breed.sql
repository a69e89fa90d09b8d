SELECT
    *,
    count(DISTINCT raw_row_id) OVER breed AS num_versions,
    count(DISTINCT load_id) OVER breed AS num_loads
FROM breed_history
WINDOW breed AS (PARTITION BY id)
QUALIFY row_number() OVER (breed ORDER BY load_id DESC, raw_row_id DESC) = 1
