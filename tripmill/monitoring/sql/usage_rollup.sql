SELECT warehouse_name, min(start_time) AS first_metered_hour, max(end_time) AS last_metered_hour,
    sum(credits_used) AS total_credits, sum(credits_used_compute) AS compute_credits,
    sum(credits_used_cloud_services) AS cloud_services_credits
FROM warehouse_metering
WHERE warehouse_name = 'TRIPS_WH' AND CAST(start_time AS DATE) BETWEEN '2024-08-01' AND '2025-07-31'
GROUP BY ALL
