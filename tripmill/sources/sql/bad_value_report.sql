SELECT column_name, bad_value, count(*) AS nb_rows, count(*) FILTER (nb_bad = 1) AS nb_only_error
FROM (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS nb_bad
    FROM (
        SELECT row_number() OVER () AS row_no, passenger_count, fare_amount, total_amount
        FROM trip_file_damaged
    ) UNPIVOT (bad_value FOR column_name IN (passenger_count, fare_amount, total_amount))
    WHERE NOT regexp_full_match(trim(bad_value, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
)
GROUP BY ALL
