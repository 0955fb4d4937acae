-- uses: check_month_loaded, check_rejection_rate, fct_trips
SELECT run_month AS source_file_month,
    CASE WHEN NOT loaded.passed THEN 'month_missing' WHEN NOT rejects.passed THEN 'too_many_rejects'
        ELSE 'published' END AS outcome,
    if(loaded.passed, rejects.nb_rows, 0) AS nb_flagged,
    if(loaded.passed, rejects.nb_rejected, 0) AS nb_rejected,
    if(outcome = 'published', trips, 0) AS nb_facts,
    if(outcome = 'published', revenue, NULL) AS total_revenue,
    if(run_month BETWEEN '2025-01-01' AND '2025-03-01', nb_facts, 0) AS nb_daily_mart_trips
FROM check_month_loaded AS loaded
JOIN check_rejection_rate AS rejects USING (run_month)
LEFT JOIN (
    SELECT source_file_month AS run_month, count(*) AS trips, sum(total_amount) AS revenue
    FROM fct_trips GROUP BY ALL
) USING (run_month)
WHERE run_month >= '2024-11-01'
