-- uses: fct_trips, dim_zone
SELECT pickup_zone_key, zone_name, borough, count(*) AS nb_trips,
    sum(total_amount) AS total_revenue, avg(total_amount) AS avg_revenue_per_trip,
    CAST(rank() OVER overall AS INT) AS demand_rank,
    CAST(rank() OVER (PARTITION BY borough ORDER BY -nb_trips, pickup_zone_key) AS INT)
        AS borough_rank,
    100 * nb_trips / sum(nb_trips) OVER () AS share_pct,
    100 * sum(nb_trips) OVER overall / sum(nb_trips) OVER () AS cumulative_pct
FROM fct_trips LEFT JOIN dim_zone ON zone_key = pickup_zone_key
GROUP BY pickup_zone_key, zone_name, borough
WINDOW overall AS (ORDER BY -nb_trips, pickup_zone_key)
