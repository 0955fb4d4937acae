-- uses: stage_trips, flag_trips, trip_copies
SELECT source_file, count(*) AS nb_raw,
    count(*) FILTER (fate = 'no month') AS nb_no_month,
    count(*) FILTER (fate = 'rejected') AS nb_rejected,
    count(*) FILTER (fate = 'copy') AS nb_duplicates,
    count(*) FILTER (fate = 'fact') AS nb_facts,
    sum(total_amount) FILTER (fate = 'fact') AS fact_revenue
FROM (
    SELECT source_file, total_amount, if(copy_no = 1, 'fact', 'copy') AS fate FROM trip_copies
    UNION ALL
    SELECT source_file, total_amount, 'rejected' FROM flag_trips WHERE rejection_reason IS NOT NULL
    UNION ALL
    SELECT source_file, total_amount, 'no month' FROM stage_trips WHERE source_file_month IS NULL
)
GROUP BY source_file
