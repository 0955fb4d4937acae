-- uses: judged_trips
SELECT source_file_month, count(*) AS nb_rows,
    count(*) FILTER ('timestamp_null' IN broken_rules) AS timestamp_null,
    count(*) FILTER ('duration_non_positive' IN broken_rules) AS duration_non_positive,
    count(*) FILTER ('duration_too_long' IN broken_rules) AS duration_too_long,
    count(*) FILTER ('pickup_outside_file_month' IN broken_rules) AS pickup_outside_file_month,
    count(*) FILTER ('distance_out_of_range' IN broken_rules) AS distance_out_of_range,
    count(*) FILTER ('amount_non_positive' IN broken_rules) AS amount_non_positive,
    count(*) FILTER ('zone_null' IN broken_rules) AS zone_null
FROM judged_trips
GROUP BY ALL
