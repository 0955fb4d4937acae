-- uses: code_labels, fct_trips
SELECT *, (
    SELECT count(*) FROM fct_trips
    WHERE code_key = CASE dimension_name
        WHEN 'payment_type' THEN payment_type_key
        WHEN 'rate_code' THEN rate_code_key
        ELSE vendor_key END
) AS nb_trips
FROM code_labels
