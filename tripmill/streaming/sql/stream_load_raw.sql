-- uses: stage_trips
SELECT source_file, count(*) AS nb_rows, min(pickup_at) AS first_pickup_at,
    max(pickup_at) AS last_pickup_at, sum(trip_distance_miles) AS total_distance_miles
FROM stage_trips
GROUP BY ALL
