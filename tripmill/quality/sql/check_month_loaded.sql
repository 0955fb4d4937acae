-- uses: checked_months
SELECT run_month, count(_source_file) AS nb_rows, nb_rows > 0 AS passed
FROM checked_months LEFT JOIN yellow_tripdata ON _source_file = main_file
GROUP BY run_month
