-- uses: flag_trips
SELECT source_file, source_file_month, ifnull(rejection_reason, 'valid') AS status,
    count(*) AS nb_rows,
    CAST(sum(count(*)) OVER (PARTITION BY source_file) AS BIGINT) AS nb_rows_total,
    round(nb_rows * 1e5 / nb_rows_total) / 1000 AS pct_of_file
FROM flag_trips
GROUP BY source_file, source_file_month, status
