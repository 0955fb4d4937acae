-- uses: fct_trips
SELECT pickup_zone_key,
    count(*) FILTER (payment_type_key = 0) AS nb_flex,
    count(*) FILTER (payment_type_key = 1) AS nb_card,
    count(*) FILTER (payment_type_key = 2) AS nb_cash,
    count(*) - nb_flex - nb_card - nb_cash AS nb_other,
    avg(total_amount) FILTER (payment_type_key = 0) AS avg_revenue_flex,
    avg(total_amount) FILTER (payment_type_key = 1) AS avg_revenue_card,
    avg(total_amount) FILTER (payment_type_key = 2) AS avg_revenue_cash,
    100 * sum(tip_amount) FILTER (tip_rate_pct IS NOT NULL)
        / sum(fare_amount) FILTER (tip_rate_pct IS NOT NULL) AS card_tip_pct
FROM fct_trips
GROUP BY pickup_zone_key
