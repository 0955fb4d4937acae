-- uses: fct_trips
SELECT column_name, key_value, count(*) AS nb_trips, sum(total_amount) AS total_revenue,
    min(pickup_at) AS first_pickup_at, max(pickup_at) AS last_pickup_at
FROM fct_trips UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (COLUMNS('_key$')))
WHERE CASE column_name
    WHEN 'payment_type_key' THEN key_value BETWEEN 0 AND 6
    WHEN 'rate_code_key' THEN key_value BETWEEN 1 AND 6 OR key_value = 99
    WHEN 'vendor_key' THEN key_value IN (1, 2, 6, 7)
    WHEN 'pickup_date_key' THEN key_value BETWEEN 20250101 AND 20250331
    ELSE key_value IN (SELECT locationid FROM taxi_zone_lookup)
END IS NOT TRUE
GROUP BY ALL
