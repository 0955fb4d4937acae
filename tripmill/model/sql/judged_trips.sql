-- Dated rows with their whole seconds and the list of all the rules that they break.
-- uses: stage_trips
SELECT *,
    CAST(floor(epoch(dropoff_at)) - floor(epoch(pickup_at)) AS BIGINT) AS seconds,
    list_filter([
        if(pickup_at IS NULL OR dropoff_at IS NULL, 'timestamp_null', NULL),
        if(dropoff_at <= pickup_at, 'duration_non_positive', NULL),
        if(seconds > 10800, 'duration_too_long', NULL),
        if(last_day(pickup_at) != last_day(source_file_month), 'pickup_outside_file_month', NULL),
        if(trip_distance_miles <= 0 OR trip_distance_miles > 100, 'distance_out_of_range', NULL),
        if(fare_amount < 0 OR total_amount <= 0, 'amount_non_positive', NULL),
        if(pickup_zone_key IS NULL OR dropoff_zone_key IS NULL, 'zone_null', NULL)
    ], lambda rule: rule IS NOT NULL) AS broken_rules
FROM stage_trips
WHERE source_file_month IS NOT NULL
