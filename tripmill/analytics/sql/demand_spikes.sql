-- uses: fct_trips
WITH hourly AS (
    SELECT pickup_zone_key, date_trunc('hour', pickup_at) AS hour_start, count(*) AS nb_trips
    FROM fct_trips GROUP BY ALL
), history AS (
    SELECT pickup_zone_key, hour_start + to_weeks(weeks) AS hour_start, sum(nb_trips) AS earlier
    FROM hourly, unnest([1, 2, 3, 4]) AS lags(weeks) GROUP BY 1, 2
)
SELECT hourly.*, ifnull(earlier, 0) / 4 AS baseline,
    (nb_trips - baseline) / sqrt(baseline + 1) AS score
FROM hourly LEFT JOIN history USING (pickup_zone_key, hour_start)
WHERE score >= 3 AND hour_start >= (SELECT min(pickup_date) + 28 FROM fct_trips)
