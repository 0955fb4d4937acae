SELECT * EXCLUDE (table_name, first_error)
FROM load_ledger
WHERE table_name = 'yellow_tripdata'
    AND CAST(last_load_time AS DATE) BETWEEN '2025-07-18' AND '2025-07-31'
    AND right(file_name, 31) GLOB 'yellow_tripdata_2025-0[123].parquet'
