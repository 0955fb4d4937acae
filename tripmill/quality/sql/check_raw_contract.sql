SELECT *, nb_violations = 0 AS passed
FROM (
    SELECT 'yellow_tripdata' AS table_name, 0::BIGINT AS columns_missing,
        count(*) - count(_source_file) AS source_file_null,
        count(*) - count(_loaded_at) AS loaded_at_null,
        count(*) FILTER (_source_file LIKE '%/%') AS name_has_folder,
        count(*) FILTER (NOT _source_file GLOB '*[0-9][0-9][0-9][0-9]-[0-9][0-9]*')
            AS name_without_month
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT 'taxi_zone_lookup' AS table_name, 0::BIGINT AS columns_missing,
        count(*) - count(_source_file) AS source_file_null,
        count(*) - count(_loaded_at) AS loaded_at_null,
        count(*) FILTER (_source_file LIKE '%/%') AS name_has_folder,
        count(*) - count(DISTINCT locationid) AS id_repeated,
        abs(count(*) - 265) AS zone_count
    FROM taxi_zone_lookup
) UNPIVOT (nb_violations FOR check_name IN (COLUMNS(* EXCLUDE (table_name))))
