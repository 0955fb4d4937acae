-- uses: mart_data_quality
SELECT * EXCLUDE (source_file, source_file_month, nb_rows_total)
FROM mart_data_quality
WHERE source_file = 'yellow_tripdata_2025-01.parquet'
