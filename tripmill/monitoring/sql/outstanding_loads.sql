SELECT table_name, file_name, last_loaded_at,
    count(DISTINCT last_load_time) AS nb_open_failures,
    min(last_load_time) AS first_failed_at,
    max(last_load_time) AS last_failed_at,
    nb_open_failures >= 3 AS retries_exhausted
FROM (
    SELECT *, max(last_load_time) FILTER (status = 'loaded')
        OVER (PARTITION BY table_name, file_name) AS last_loaded_at
    FROM load_ledger
)
WHERE status = 'failed' AND ifnull(last_load_time > last_loaded_at, true)
GROUP BY table_name, file_name, last_loaded_at
