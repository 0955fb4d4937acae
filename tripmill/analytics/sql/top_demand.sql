-- uses: fact_millionths, dim_zone, code_labels
SELECT demand_rank, ifnull(zone_name, 'Inconnue') AS pickup_zone,
    ifnull(borough, 'Inconnu') AS borough, pickup_hour,
    ifnull(code_label, 'Inconnu') AS payment_type, nb_trips,
    round(revenue / 1e4) / 100 AS total_revenue,
    round(revenue / (nb_billed * 1e4)) / 100 AS avg_revenue_per_trip
FROM (
    SELECT pickup_zone_key AS zone_key, pickup_hour, payment_type_key, count(*) AS nb_trips,
        sum(total_amount) AS revenue, count(total_amount) AS nb_billed,
        CAST(row_number() OVER (ORDER BY -nb_trips, zone_key, pickup_hour, payment_type_key) AS INT)
            AS demand_rank
    FROM fact_millionths
    WHERE source_file_month BETWEEN '2025-01-01' AND '2025-03-01'
    GROUP BY zone_key, pickup_hour, payment_type_key
    QUALIFY demand_rank <= 10
)
LEFT JOIN dim_zone USING (zone_key)
LEFT JOIN code_labels ON dimension_name = 'payment_type' AND code_key = payment_type_key
