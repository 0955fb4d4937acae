-- uses: fct_trips, reversal_matching
SELECT pickup_date, nb_trips, CAST(ifnull(cancelled, 0) AS BIGINT) AS nb_cancelled, gross_revenue,
    ifnull(refunded, 0) AS cancelled_revenue, gross_revenue - cancelled_revenue AS net_revenue
FROM (
    SELECT pickup_date, count(*) AS nb_trips, ifnull(sum(total_amount), 0) AS gross_revenue
    FROM fct_trips GROUP BY ALL
) LEFT JOIN (
    SELECT date(pickup_at) AS pickup_date, sum(least(nb_reversals, nb_facts)) AS cancelled,
        sum(least(nb_reversals, nb_facts) * amount) AS refunded
    FROM reversal_matching GROUP BY ALL
) USING (pickup_date)
