SELECT _source_file AS source_file, count(*) AS nb_rows, min(_loaded_at) AS first_loaded_at
FROM yellow_tripdata
GROUP BY ALL
