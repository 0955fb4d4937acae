-- A spell starts at a pickup that no other precedes by 15 minutes or less.
-- uses: fct_trips
SELECT pickup_zone_key, first_pickup_at, max(pickup_at) AS last_pickup_at, count(*) AS nb_trips,
    sum(total_amount) AS total_revenue
FROM (
    SELECT *, max(pickup_at) FILTER (nb_just_before = 0)
        OVER (PARTITION BY pickup_zone_key ORDER BY pickup_at) AS first_pickup_at
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY pickup_zone_key ORDER BY pickup_at
            RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ) AS nb_just_before
        FROM fct_trips
    )
)
GROUP BY ALL
