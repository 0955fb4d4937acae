-- uses: checked_months, flag_trips
SELECT run_month, count(source_file_month) AS nb_rows, count(rejection_reason) AS nb_rejected,
    nb_rejected * 100 / nullif(nb_rows, 0) AS rejected_pct, rejected_pct < 10 AS passed
FROM checked_months LEFT JOIN flag_trips ON source_file_month = run_month
GROUP BY run_month
