-- uses: fct_trips
WITH routes AS (
    SELECT pickup_zone_key, dropoff_zone_key, count(*) AS nb_trips,
        sum(total_amount) AS total_revenue, avg(trip_distance_miles) AS avg_distance_miles,
        quantile_cont(trip_duration_min, 0.5) AS median_duration_min,
        quantile_cont(trip_duration_min, 0.9) AS p90_duration_min
    FROM fct_trips GROUP BY ALL
)
SELECT routes.*, ifnull(back.nb_trips, 0) AS nb_return_trips
FROM routes LEFT JOIN routes AS back ON back.pickup_zone_key = routes.dropoff_zone_key
    AND back.dropoff_zone_key = routes.pickup_zone_key
