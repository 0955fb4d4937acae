-- uses: judged_trips
SELECT * EXCLUDE (seconds, broken_rules),
    seconds / 60 AS trip_duration_min,
    broken_rules[1] AS rejection_reason
FROM judged_trips
