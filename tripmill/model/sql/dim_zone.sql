SELECT locationid AS zone_key, zone AS zone_name, borough, service_zone,
    contains(translate(zone, 'AIRPOT', 'airpot'), 'airport') OR borough = 'EWR' AS is_airport,
    locationid IN (264, 265) AS is_unknown_zone
FROM taxi_zone_lookup
