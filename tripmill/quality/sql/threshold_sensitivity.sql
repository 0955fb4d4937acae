-- uses: judged_trips
SELECT source_file_month, max_distance_miles, max_duration_min, count(*) AS nb_rows,
    count(reason) AS nb_rejected, count(*) FILTER (reason = 'duration') AS nb_too_long,
    count(*) FILTER (reason = 'distance') AS nb_bad_distance,
    nb_rejected * 100 / nb_rows AS rejected_pct, rejected_pct < 10 AS passed
FROM (
    SELECT *, CASE
        WHEN broken_rules && ['timestamp_null', 'duration_non_positive'] THEN 'other'
        WHEN seconds > max_duration_min * 60 THEN 'duration'
        WHEN 'pickup_outside_file_month' IN broken_rules THEN 'other'
        WHEN trip_distance_miles <= 0 OR trip_distance_miles > max_distance_miles THEN 'distance'
        WHEN broken_rules && ['amount_non_positive', 'zone_null'] THEN 'other'
    END AS reason
    FROM judged_trips,
        unnest([10, 25, 100, 200]) AS distances(max_distance_miles),
        unnest([30, 60, 180, 360]) AS durations(max_duration_min)
)
GROUP BY source_file_month, max_distance_miles, max_duration_min
