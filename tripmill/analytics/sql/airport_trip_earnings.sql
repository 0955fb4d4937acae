-- uses: fct_trips, dim_zone
SELECT zone_key AS airport_zone_key, zone_name AS airport_name, direction, pickup_hour,
    count(*) AS nb_trips, avg(total_amount) AS avg_revenue_per_trip, avg(tolls_amount) AS avg_tolls,
    60 * sum(total_amount) / nullif(sum(trip_duration_min), 0) AS revenue_per_hour_driven
FROM (
    SELECT pickup_zone_key AS zone_key, 'from' AS direction, * FROM fct_trips
    UNION ALL
    SELECT dropoff_zone_key, 'to', * FROM fct_trips
) JOIN dim_zone USING (zone_key)
WHERE is_airport
GROUP BY ALL
