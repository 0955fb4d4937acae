-- uses: fct_trips
WITH grid AS (
    SELECT pickup_zone_key, source_file_month, count(trip_sk) AS nb_trips,
        nb_trips / day(last_day(source_file_month)) AS trips_per_day,
        CAST(rank() OVER (PARTITION BY source_file_month ORDER BY -nb_trips) AS INT) AS demand_rank
    FROM (
        FROM (SELECT DISTINCT pickup_zone_key FROM fct_trips),
            (SELECT DISTINCT source_file_month FROM fct_trips)
    ) LEFT JOIN fct_trips USING (pickup_zone_key, source_file_month)
    GROUP BY pickup_zone_key, source_file_month
)
SELECT grid.*, grid.trips_per_day / nullif(earlier.trips_per_day, 0) AS demand_ratio,
    earlier.demand_rank - grid.demand_rank AS rank_gain
FROM grid LEFT JOIN grid AS earlier ON earlier.pickup_zone_key = grid.pickup_zone_key
    AND earlier.source_file_month + INTERVAL 1 MONTH = grid.source_file_month
