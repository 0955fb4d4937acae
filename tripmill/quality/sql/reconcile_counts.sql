-- uses: flag_trips, fct_trips, mart_zone_hourly_demand, mart_data_quality
SELECT *, nb_rows = expected_rows AS is_match
FROM (VALUES
    ('raw', (SELECT count(*) FROM yellow_tripdata), 11198026::BIGINT),
    ('zones', (SELECT count(*) FROM taxi_zone_lookup), 265),
    ('flagged', (SELECT count(*) FROM flag_trips), 11198026),
    ('fct_trips', (SELECT count(*) FROM fct_trips), 10382378),
    ('mart_zone_hourly_demand', (SELECT count(*) FROM mart_zone_hourly_demand), 11524),
    ('mart_data_quality', (SELECT count(*) FROM mart_data_quality), 18)
) AS sizes(table_name, nb_rows, expected_rows)
