-- Every fact is linked to itself, so each one reaches the first member of its cluster.
-- uses: fct_trips
WITH RECURSIVE points AS (
    SELECT struct_pack(vendor_key, pickup_zone_key, dropoff_zone_key, trip_distance_miles,
            fare_amount, total_amount) AS shared,
        struct_pack(pickup_at, dropoff_at) AS times
    FROM fct_trips
), links AS (
    SELECT a.shared, a.times AS here, b.times AS there
    FROM points AS a JOIN points AS b ON a.shared IS NOT DISTINCT FROM b.shared
    WHERE abs(epoch_us(a.times.pickup_at) - epoch_us(b.times.pickup_at)) <= 60e6
        AND abs(epoch_us(a.times.dropoff_at) - epoch_us(b.times.dropoff_at)) <= 60e6
), reached AS (
    FROM links
    UNION
    SELECT reached.shared, reached.here, links.there
    FROM reached JOIN links
        ON reached.shared IS NOT DISTINCT FROM links.shared AND reached.there = links.here
)
SELECT unnest(shared), unnest(first_member), last_pickup_at, nb_trips
FROM (
    SELECT shared, first_member, max(here.pickup_at) AS last_pickup_at, count(*) AS nb_trips
    FROM (SELECT shared, here, min(there) AS first_member FROM reached GROUP BY ALL)
    GROUP BY ALL
)
WHERE nb_trips > 1
