-- uses: fct_trips
SELECT pickup_zone_key, is_weekend, pickup_hour, count(*) AS nb_trips,
    CAST(rank() OVER (zone_day ORDER BY -nb_trips, pickup_hour) AS INT) AS peak_rank,
    100 * nb_trips / sum(nb_trips) OVER zone_day AS share_pct,
    avg(total_amount) AS avg_revenue_per_trip
FROM fct_trips
GROUP BY pickup_zone_key, is_weekend, pickup_hour
WINDOW zone_day AS (PARTITION BY pickup_zone_key, is_weekend)
QUALIFY peak_rank <= 3
