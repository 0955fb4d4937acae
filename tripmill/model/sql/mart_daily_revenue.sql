-- uses: fact_millionths, calendar_days, code_labels
SELECT full_date, day_name, calendar_days.is_weekend, code_label AS payment_type_label,
    count(*) AS nb_trips,
    round(sum(total_amount) / 1e4) / 100 AS total_revenue,
    round(sum(fare_amount) / 1e4) / 100 AS total_fare,
    round(sum(tip_amount) / 1e4) / 100 AS total_tips,
    round(sum(surcharges_amount) / 1e4) / 100 AS total_surcharges,
    round(sum(total_amount) / (count(total_amount) * 1e4)) / 100 AS avg_revenue_per_trip,
    round(sum(trip_distance_miles) / 1e5) / 10 AS total_distance_miles
FROM calendar_days
JOIN fact_millionths ON pickup_date = full_date
LEFT JOIN code_labels ON dimension_name = 'payment_type' AND code_key = payment_type_key
GROUP BY ALL
