-- uses: fct_trips
WITH RECURSIVE pairs AS (
    SELECT zone_key, other, count(*) AS traffic,
        traffic * traffic / sum(traffic) OVER (PARTITION BY other) AS intensity
    FROM (
        SELECT unnest([pickup_zone_key, dropoff_zone_key]) AS zone_key,
            unnest([dropoff_zone_key, pickup_zone_key]) AS other
        FROM fct_trips
    )
    WHERE zone_key != other
    GROUP BY zone_key, other
), partners AS (
    SELECT zone_key, CAST(sum(traffic) AS BIGINT) AS nb_trips,
        first(other ORDER BY -intensity, other) AS partner_zone_key
    FROM pairs GROUP BY ALL
), reached(zone_key, other) AS (
    SELECT zone_key, zone_key FROM partners
    UNION
    SELECT reached.zone_key, partners.zone_key + partner_zone_key - other
    FROM reached JOIN partners ON other IN (partners.zone_key, partner_zone_key)
)
SELECT partners.*, min(other) AS area_key, count(*) AS area_size
FROM partners JOIN reached USING (zone_key)
GROUP BY ALL
