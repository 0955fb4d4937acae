-- uses: trip_copies
WITH copies AS (
    SELECT *, source_file IN (
        'yellow_tripdata_2025-01.parquet', 'yellow_tripdata_2025-03 (complément).parquet'
    ) AS is_withdrawn
    FROM trip_copies
)
SELECT lost.vendor_key, lost.pickup_at, lost.dropoff_at, lost.pickup_zone_key,
    lost.dropoff_zone_key, lost.trip_distance_miles, lost.fare_amount, lost.total_amount,
    if(heir.copy_no IS NULL, 'deleted', 'replaced') AS change_type,
    lost.source_file AS file_before, lost.payment_type_key AS payment_before,
    lost.tip_amount AS tip_before, heir.source_file AS file_after,
    heir.payment_type_key AS payment_after, heir.tip_amount AS tip_after
FROM copies AS lost
LEFT JOIN (
    FROM copies WHERE NOT is_withdrawn
    QUALIFY row_number() OVER (PARTITION BY trip_sk ORDER BY copy_no) = 1
) AS heir USING (trip_sk)
WHERE lost.is_withdrawn AND lost.copy_no = 1
