-- uses: labelled_facts, dim_zone, calendar_days
SELECT vendor_key, pickup_at, dropoff_at, pickup_zone_key, dropoff_zone_key, trip_distance_miles,
    fare_amount, total_amount, tip_amount, source_file_month,
    origin.zone_name AS pickup_zone_name, origin.borough AS pickup_borough,
    destination.zone_name AS dropoff_zone_name, destination.borough AS dropoff_borough,
    vendor_name, rate_code_label, payment_type_label, day_name
FROM labelled_facts
LEFT JOIN dim_zone AS origin ON origin.zone_key = pickup_zone_key
LEFT JOIN dim_zone AS destination ON destination.zone_key = dropoff_zone_key
LEFT JOIN calendar_days ON full_date = pickup_date
