SELECT vendorid AS vendor_key, ifnull(ratecodeid, 99) AS rate_code_key,
    payment_type AS payment_type_key, pulocationid AS pickup_zone_key,
    dolocationid AS dropoff_zone_key, tpep_pickup_datetime AS pickup_at,
    tpep_dropoff_datetime AS dropoff_at, passenger_count, trip_distance AS trip_distance_miles,
    store_and_fwd_flag = 'Y' AS is_store_and_forward, fare_amount, extra AS extra_amount,
    mta_tax AS mta_tax_amount, tip_amount, tolls_amount,
    improvement_surcharge AS improvement_surcharge_amount,
    ifnull(congestion_surcharge, 0) AS congestion_surcharge_amount,
    ifnull(airport_fee, 0) AS airport_fee_amount,
    ifnull(cbd_congestion_fee, 0) AS cbd_congestion_fee_amount,
    total_amount, _source_file AS source_file,
    CAST(nullif(regexp_extract(_source_file, '[0-9]{4}-[0-9]{2}'), '') || '-01' AS DATE)
        AS source_file_month,
    _loaded_at AS loaded_at
FROM yellow_tripdata
