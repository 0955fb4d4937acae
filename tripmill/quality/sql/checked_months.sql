SELECT CAST(month AS DATE) AS run_month,
    strftime(month, 'yellow_tripdata_%Y-%m.parquet') AS main_file
FROM generate_series(DATE '2024-10-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months(month)
