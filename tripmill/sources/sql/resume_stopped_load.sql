SELECT *, 1::BIGINT AS nb_history_entries
FROM (
    SELECT 'yellow_tripdata_2025-06.parquet' AS source_file, count(*) AS nb_rows,
        sum(trip_distance) AS total_distance_miles, least(count(*), 1) AS nb_load_times
    FROM trip_file_standard
    UNION ALL
    SELECT 'yellow_tripdata_2024-10.parquet', count(*), sum(trip_distance), least(count(*), 1)
    FROM trip_file_legacy
)
