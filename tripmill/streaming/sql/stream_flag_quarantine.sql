-- uses: stage_trips, flag_trips
SELECT if(status = 'valid', 'accepted', 'quarantine') AS destination, source_file_month, status,
    count(*) AS nb_rows, min(pickup_at) AS first_pickup_at, max(pickup_at) AS last_pickup_at
FROM (
    SELECT source_file_month, pickup_at, ifnull(rejection_reason, 'valid') AS status FROM flag_trips
    UNION ALL
    SELECT NULL, pickup_at, 'no_file_month' FROM stage_trips WHERE source_file_month IS NULL
)
GROUP BY ALL
