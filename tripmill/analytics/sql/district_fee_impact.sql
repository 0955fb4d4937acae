-- uses: enrich_trips
WITH trips AS (SELECT *, pickup_at >= TIMESTAMP '2025-01-05' AS is_after FROM enrich_trips),
district AS (
    SELECT pickup_zone_key FROM trips WHERE is_after
    GROUP BY ALL HAVING 10 * count(*) FILTER (cbd_congestion_fee_amount > 0) >= 9 * count(*)
),
compared AS (
    SELECT in_district, is_weekend, pickup_hour,
        count(*) FILTER (NOT is_after) AS trips_before, count(*) FILTER (is_after) AS trips_after,
        avg(total_amount) FILTER (NOT is_after) AS avg_revenue_before,
        avg(total_amount) FILTER (is_after) AS avg_revenue_after,
        sum(trip_distance_miles) FILTER (NOT is_after)
            / nullif(sum(minutes) FILTER (NOT is_after), 0) * 60 AS mph_before,
        sum(trip_distance_miles) FILTER (is_after)
            / nullif(sum(minutes) FILTER (is_after), 0) * 60 AS mph_after,
        sum(cbd_congestion_fee_amount) FILTER (is_after) AS fee_collected
    FROM (
        SELECT *, if(trip_distance_miles IS NULL, NULL, trip_duration_min) AS minutes,
            pickup_zone_key IN (FROM district) OR dropoff_zone_key IN (FROM district) AS in_district
        FROM trips
    )
    GROUP BY ALL
)
SELECT own.*, own.trips_after / nullif(own.trips_before, 0)
    / nullif(outside.trips_after / nullif(outside.trips_before, 0), 0) AS demand_effect
FROM compared AS own
LEFT JOIN compared AS outside ON own.in_district AND NOT outside.in_district
    AND own.is_weekend = outside.is_weekend AND own.pickup_hour = outside.pickup_hour
