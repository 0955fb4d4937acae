-- uses: trip_copies
SELECT pickup_date, count(*) FILTER (in_main_file) AS trips_before, count(*) AS trips_after,
    sum(total_amount) FILTER (in_main_file) AS revenue_before, sum(total_amount) AS revenue_after
FROM (
    SELECT trip_sk, date(pickup_at) AS pickup_date, total_amount,
        bool_or(source_file = strftime(source_file_month, 'yellow_tripdata_%Y-%m.parquet'))
            AS in_main_file
    FROM trip_copies GROUP BY ALL
)
GROUP BY ALL
