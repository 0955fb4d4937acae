-- uses: trip_copies, fct_trips
SELECT relation_name, ifnull(strftime(month, '%Y-%m'), 'all') AS month_scope, nb_rows, nb_keys,
    nb_rows = nb_keys AS passed
FROM (
    SELECT 'valid', source_file_month, count(*), count(DISTINCT trip_sk)
    FROM trip_copies GROUP BY ROLLUP (source_file_month)
    UNION ALL
    SELECT 'facts', source_file_month, count(*), count(DISTINCT trip_sk)
    FROM fct_trips GROUP BY ROLLUP (source_file_month)
) AS scopes(relation_name, month, nb_rows, nb_keys)
