SELECT usage_date, ifnull(used, 0) AS credits, ifnull(attempts, 0) AS nb_attempts,
    ifnull(failures, 0) AS nb_failed, CAST(ifnull(loaded, 0) AS BIGINT) AS rows_loaded,
    credits / nullif(rows_loaded, 0) * 1e6 AS credits_per_million_rows
FROM (
    SELECT CAST(start_time AS DATE) AS usage_date, sum(credits_used) AS used
    FROM warehouse_metering WHERE warehouse_name = 'TRIPS_WH' GROUP BY ALL
) FULL JOIN (
    SELECT CAST(last_load_time AS DATE) AS usage_date, count(*) AS attempts,
        count(*) FILTER (status = 'failed') AS failures,
        sum(row_count) FILTER (status = 'loaded') AS loaded
    FROM load_ledger GROUP BY ALL
) USING (usage_date)
