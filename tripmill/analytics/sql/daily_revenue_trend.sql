-- uses: fct_trips, dim_zone, calendar_days
WITH trips AS (
    SELECT borough, pickup_date, total_amount
    FROM fct_trips LEFT JOIN dim_zone ON zone_key = pickup_zone_key
    WHERE pickup_date IN (SELECT full_date FROM calendar_days)
), days AS (
    SELECT grid.borough, full_date, count(pickup_date) AS nb_trips,
        ifnull(sum(total_amount), 0) AS total_revenue
    FROM (FROM (SELECT DISTINCT borough FROM trips), calendar_days) AS grid
    LEFT JOIN trips ON trips.borough IS NOT DISTINCT FROM grid.borough AND pickup_date = full_date
    GROUP BY ALL
)
SELECT *, avg(total_revenue) OVER (series ROWS 6 PRECEDING) AS avg_revenue_7d,
    sum(total_revenue) OVER (series ROWS day(full_date) - 1 PRECEDING) AS month_to_date_revenue,
    lag(nb_trips, 7) OVER series AS trips_week_before
FROM days
WINDOW series AS (PARTITION BY borough ORDER BY full_date)
