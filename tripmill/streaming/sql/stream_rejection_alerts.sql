-- uses: flag_trips
SELECT vendor_key, time_bucket(INTERVAL 6 HOUR, pickup_at) - to_hours(back) AS window_start,
    count(*) AS nb_rows, count(rejection_reason) AS nb_rejected,
    nb_rejected * 100 / nb_rows AS rejected_pct, rejected_pct >= 10 AS is_alert
FROM flag_trips, unnest([0, 6, 12, 18]) AS starts(back)
WHERE pickup_at IS NOT NULL
GROUP BY vendor_key, window_start
