-- uses: judged_trips
SELECT source_file_month, count(*) AS nb_rows,
    count(*) FILTER (is_outside) AS nb_outside_month,
    min(pickup_at) FILTER (is_outside) AS first_outside_at,
    max(pickup_at) FILTER (is_outside) AS last_outside_at,
    count(*) FILTER (total_amount < 0) AS nb_negative_totals,
    min(total_amount) FILTER (total_amount < 0) AS min_negative_total,
    count(*) FILTER (dropoff_at < pickup_at) AS nb_negative_durations
FROM (SELECT *, 'pickup_outside_file_month' IN broken_rules AS is_outside FROM judged_trips)
GROUP BY ALL
