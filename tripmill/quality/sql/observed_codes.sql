SELECT column_name, code_value, count(*) AS nb_rows
FROM (
    SELECT CAST(COLUMNS(['vendorid', 'ratecodeid', 'payment_type', 'store_and_fwd_flag']) AS TEXT)
    FROM yellow_tripdata
) UNPIVOT INCLUDE NULLS (code_value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
