-- Ratios are taken between whole numbers, so that a tie is exact when it is rounded.
-- uses: trip_copies
SELECT * EXCLUDE (seconds, copy_no),
    CAST(pickup_at AS DATE) AS pickup_date,
    CAST(strftime(pickup_at, '%Y%m%d') AS INT) AS pickup_date_key,
    CAST(hour(pickup_at) AS INT) AS pickup_hour,
    CAST(isodow(pickup_at) AS INT) AS pickup_day_of_week_iso,
    isodow(pickup_at) IN (6, 7) AS is_weekend,
    round(seconds * 100 / 60) / 100 AS trip_duration_min,
    round(round(trip_distance_miles * 1e6) * 36 / nullif(seconds * 100, 0)) / 100 AS avg_speed_mph,
    if(payment_type_key = 1 AND fare_amount > 0,
        round(round(tip_amount * 1e6) * 1e4 / round(fare_amount * 1e6)) / 100, NULL) AS tip_rate_pct
FROM trip_copies
WHERE copy_no = 1
