-- The demand mart over all months, and over all months but April 2025.
-- uses: fact_millionths, dim_zone
SELECT scope, pickup_zone_key, zone_name AS pickup_zone_name, borough AS pickup_borough,
    is_airport AS pickup_is_airport, pickup_hour, is_weekend,
    count(*) AS nb_trips,
    count(DISTINCT pickup_date) AS nb_days,
    round(nb_trips * 10 / nb_days) / 10 AS avg_trips_per_day,
    round(sum(total_amount) / 1e4) / 100 AS total_revenue,
    round(sum(total_amount) / (count(total_amount) * 1e4)) / 100 AS avg_revenue_per_trip,
    round(sum(fare_amount) / (count(fare_amount) * 1e4)) / 100 AS avg_fare,
    round(sum(trip_distance_miles) / (count(trip_distance_miles) * 1e4)) / 100
        AS avg_distance_miles,
    round(sum(trip_duration_min) / (count(trip_duration_min) * 1e5)) / 10 AS avg_duration_min,
    round(sum(avg_speed_mph) / (count(avg_speed_mph) * 1e5)) / 10 AS avg_speed_mph,
    round(sum(tip_rate_pct) / (count(tip_rate_pct) * 1e5)) / 10 AS avg_tip_rate_pct_card,
    round(sum(total_amount) * 6000 / nullif(sum(trip_duration_min), 0)) / 100
        AS revenue_per_hour_driven
FROM (
    SELECT 'all' AS scope, * FROM fact_millionths
    UNION ALL
    SELECT 'without April', * FROM fact_millionths WHERE source_file_month != DATE '2025-04-01'
)
LEFT JOIN dim_zone ON zone_key = pickup_zone_key
GROUP BY scope, pickup_zone_key, zone_name, borough, is_airport, pickup_hour, is_weekend
