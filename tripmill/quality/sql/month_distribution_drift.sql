-- uses: fct_trips
WITH shares AS (
    SELECT source_file_month, column_name, ifnull(CAST(value AS TEXT), 'none') AS value,
        count(*) / sum(count(*)) OVER (PARTITION BY source_file_month, column_name) AS share
    FROM fct_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        pickup_zone_key, dropoff_zone_key, pickup_hour, payment_type_key, rate_code_key, vendor_key
    ))
    GROUP BY source_file_month, column_name, value
), earlier AS (
    SELECT * REPLACE (CAST(source_file_month + INTERVAL 1 MONTH AS DATE) AS source_file_month)
    FROM shares
)
SELECT source_file_month, column_name,
    sum(abs(ifnull(shares.share, 0) - ifnull(earlier.share, 0))) / 2 AS drift,
    count(*) - count(earlier.share) AS nb_new_values,
    count(*) - count(shares.share) AS nb_lost_values
FROM shares FULL JOIN earlier USING (source_file_month, column_name, value)
GROUP BY ALL
HAVING count(shares.share) > 0 AND count(earlier.share) > 0
