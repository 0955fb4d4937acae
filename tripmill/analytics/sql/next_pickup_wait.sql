-- uses: fct_trips
SELECT dropoff_zone_key, CAST(hour(dropoff_at) AS INT) AS dropoff_hour, count(*) AS nb_dropoffs,
    count(*) FILTER (wait <= 60) AS nb_followed, avg(wait) FILTER (wait <= 60) AS avg_wait_min,
    max(wait) FILTER (wait <= 60) AS max_wait_min
FROM (
    SELECT ended.dropoff_zone_key, ended.dropoff_at,
        (epoch_us(begun.pickup_at) - epoch_us(ended.dropoff_at)) / 60e6 AS wait
    FROM fct_trips AS ended ASOF LEFT JOIN fct_trips AS begun
        ON begun.pickup_zone_key = ended.dropoff_zone_key AND ended.dropoff_at < begun.pickup_at
)
GROUP BY ALL
