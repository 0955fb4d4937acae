-- uses: fct_trips
SELECT zone_key, hour_start, count(*) FILTER (change < 0) AS nb_pickups,
    count(*) FILTER (change > 0) AS nb_dropoffs, CAST(sum(change) AS BIGINT) AS net_arrivals,
    CAST(sum(net_arrivals) OVER (PARTITION BY zone_key, date(hour_start) ORDER BY hour_start)
        AS BIGINT) AS day_balance
FROM (
    SELECT pickup_zone_key, date_trunc('hour', pickup_at), -1 FROM fct_trips
    UNION ALL
    SELECT dropoff_zone_key, date_trunc('hour', dropoff_at), 1 FROM fct_trips
) AS stops(zone_key, hour_start, change)
GROUP BY zone_key, hour_start
