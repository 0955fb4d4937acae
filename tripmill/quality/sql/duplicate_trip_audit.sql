-- uses: trip_copies
SELECT vendor_key, pickup_at, dropoff_at, pickup_zone_key, dropoff_zone_key, trip_distance_miles,
    fare_amount, total_amount, count(*) AS nb_rows, count(DISTINCT source_file) AS nb_files,
    count(DISTINCT row(*COLUMNS(* EXCLUDE (source_file, loaded_at, copy_no)))) AS nb_versions,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    arg_min(source_file, copy_no) AS kept_file
FROM trip_copies
GROUP BY ALL
HAVING count(*) > 1
