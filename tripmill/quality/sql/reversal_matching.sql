-- uses: stage_trips, fct_trips
SELECT vendor_key, pickup_at, dropoff_at, pickup_zone_key, dropoff_zone_key,
    abs(total_amount) AS amount,
    count(*) FILTER (total_amount < 0) AS nb_reversals,
    count(*) FILTER (total_amount > 0 AND trip_sk IS NULL) AS nb_charges,
    greatest(nb_reversals - nb_charges, 0) AS nb_unmatched,
    count(trip_sk) AS nb_facts
FROM (FROM stage_trips UNION ALL BY NAME FROM fct_trips)
GROUP BY vendor_key, pickup_at, dropoff_at, pickup_zone_key, dropoff_zone_key, amount
HAVING nb_reversals > 0
