-- uses: fct_trips, code_labels
SELECT fct_trips.*, vendor.code_label AS vendor_name, rate.code_label AS rate_code_label,
    payment.code_label AS payment_type_label
FROM fct_trips
LEFT JOIN code_labels AS vendor ON vendor.dimension_name = 'vendor' AND vendor.code_key = vendor_key
LEFT JOIN code_labels AS rate ON rate.dimension_name = 'rate_code' AND rate.code_key = rate_code_key
LEFT JOIN code_labels AS payment
    ON payment.dimension_name = 'payment_type' AND payment.code_key = payment_type_key
