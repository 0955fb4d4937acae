-- uses: judged_trips
SELECT source_file_month, CAST(rule_no AS INT) AS rule_no, rule_name,
    count(*) FILTER (list_contains(broken_rules, rule_name)) AS nb_independent,
    count(*) FILTER (broken_rules[1] = rule_name) AS nb_first_match,
    count(*) FILTER (list_contains(broken_rules[2:], rule_name)) AS nb_masked
FROM judged_trips, unnest([
    'timestamp_null', 'duration_non_positive', 'duration_too_long', 'pickup_outside_file_month',
    'distance_out_of_range', 'amount_non_positive', 'zone_null'
]) WITH ORDINALITY AS rules(rule_name, rule_no)
GROUP BY ALL
