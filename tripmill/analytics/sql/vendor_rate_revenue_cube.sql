-- uses: labelled_facts
SELECT CAST(grouping(vendor_name, rate_code_label, payment_type_label) AS INT) AS subtotal_level,
    vendor_name, rate_code_label, payment_type_label, count(*) AS nb_trips,
    sum(total_amount) AS total_revenue, avg(total_amount) AS avg_revenue_per_trip,
    sum(surcharges_amount) AS total_surcharges
FROM labelled_facts
GROUP BY CUBE (vendor_name, rate_code_label, payment_type_label)
HAVING nb_trips > 0
