-- The peak is reached at the start of some trip's piece of the hour.
-- uses: fct_trips, dim_zone
WITH pieces AS (
    SELECT borough, hour_start, greatest(pickup_at, hour_start) AS since,
        least(dropoff_at, hour_start + INTERVAL 1 HOUR) AS until
    FROM (
        SELECT *, unnest(range(date_trunc('hour', pickup_at), dropoff_at, INTERVAL 1 HOUR))
            AS hour_start
        FROM fct_trips LEFT JOIN dim_zone ON zone_key = pickup_zone_key
    )
)
SELECT borough, hour_start, count(*) AS nb_trips,
    max((
        SELECT count(*) FROM pieces AS other
        WHERE other.borough IS NOT DISTINCT FROM pieces.borough
            AND other.hour_start = pieces.hour_start
            AND other.since <= pieces.since AND pieces.since < other.until
    )) AS peak_trips,
    sum(epoch_us(until) - epoch_us(since)) / 60e6 AS occupied_minutes
FROM pieces
GROUP BY borough, hour_start
