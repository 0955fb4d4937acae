-- uses: fct_trips, dim_zone
SELECT pickup_hour, is_weekend, pickup_zone_key, nb_trips,
    CAST(whole + CAST(
        rank() OVER (slot ORDER BY -remainder, -nb_trips, pickup_zone_key) + sum(whole) OVER slot
            <= 180 AS INT) AS INT) AS nb_taxis
FROM (
    SELECT pickup_hour, is_weekend, pickup_zone_key, count(*) AS nb_trips,
        sum(nb_trips) OVER (PARTITION BY pickup_hour, is_weekend) AS slot_trips,
        180 * nb_trips // slot_trips AS whole, 180 * nb_trips % slot_trips AS remainder
    FROM fct_trips JOIN dim_zone ON zone_key = pickup_zone_key AND NOT is_unknown_zone
    GROUP BY pickup_hour, is_weekend, pickup_zone_key
)
WINDOW slot AS (PARTITION BY pickup_hour, is_weekend)
QUALIFY nb_taxis > 0
