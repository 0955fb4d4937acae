-- Valid rows with the key of their trip, numbered by precedence within it.
-- uses: judged_trips
SELECT * EXCLUDE (broken_rules),
    md5(concat(vendor_key, '|', pickup_at, '|', dropoff_at, '|', pickup_zone_key, '|',
        dropoff_zone_key, '|', trip_distance_miles, '|', abs(fare_amount), '|', total_amount))
        AS trip_sk,
    row_number() OVER (
        PARTITION BY trip_sk
        ORDER BY loaded_at, rate_code_key, payment_type_key, passenger_count, is_store_and_forward,
            extra_amount, mta_tax_amount, tip_amount, tolls_amount, improvement_surcharge_amount,
            congestion_surcharge_amount, airport_fee_amount, cbd_congestion_fee_amount, source_file
    ) AS copy_no
FROM judged_trips
WHERE len(broken_rules) = 0
