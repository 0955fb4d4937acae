-- uses: fct_trips, dim_zone
SELECT pickup_zone_key, date_trunc('hour', pickup_at) AS window_start, zone_name, borough,
    count(*) AS nb_trips, sum(total_amount) AS total_revenue
FROM fct_trips LEFT JOIN dim_zone ON zone_key = pickup_zone_key
GROUP BY ALL
