-- uses: fct_trips
SELECT vendor_key, pickup_at, dropoff_at, pickup_zone_key, dropoff_zone_key, trip_distance_miles,
    fare_amount, total_amount, nb_route_trips, q1_fare, q3_fare,
    CASE WHEN round(fare_amount - 4 * q3_fare + 3 * q1_fare, 6) > 0 THEN 'high'
        WHEN round(fare_amount - 4 * q1_fare + 3 * q3_fare, 6) < 0 THEN 'low' END AS outlier_side
FROM fct_trips JOIN (
    SELECT pickup_zone_key, dropoff_zone_key, count(*) AS nb_route_trips,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1_fare,
        list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3_fare
    FROM fct_trips WHERE fare_amount IS NOT NULL GROUP BY ALL
) USING (pickup_zone_key, dropoff_zone_key)
WHERE nb_route_trips >= 10 AND outlier_side IS NOT NULL
