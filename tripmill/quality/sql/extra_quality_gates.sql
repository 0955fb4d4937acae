-- uses: enrich_trips
WITH known AS (SELECT locationid FROM taxi_zone_lookup WHERE locationid NOT IN (264, 265))
SELECT *, bool_and(passed) OVER (PARTITION BY source_file_month) AS month_passed
FROM (
    SELECT source_file_month, gate_name, count(*) AS nb_trips,
        count(*) FILTER (violates) AS nb_violations,
        nb_violations * 100 / nb_trips AS violation_pct, violation_pct < max_pct AS passed
    FROM (
        SELECT source_file_month,
            unnest(['implausible_speed', 'unknown_zone', 'district_fee_absent']) AS gate_name,
            unnest([1, 5, 90]) AS max_pct,
            unnest([
                avg_speed_mph > 80,
                pickup_zone_key NOT IN (FROM known) OR dropoff_zone_key NOT IN (FROM known),
                cbd_congestion_fee_amount = 0
            ]) AS violates
        FROM enrich_trips
    )
    GROUP BY source_file_month, gate_name, max_pct
)
