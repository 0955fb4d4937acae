-- uses: backfill_months
SELECT phase, source_file_month,
    if(month(source_file_month) <= cleaned, nb_flagged, 0) AS nb_flagged,
    if(month(source_file_month) <= cleaned, backfill_months.nb_facts, 0) AS nb_enriched,
    if(month(source_file_month) <= finished, nb_facts, 0) AS nb_facts,
    if(month(source_file_month) <= finished, nb_daily_mart_trips, 0) AS nb_daily_mart_trips
FROM backfill_months,
    (VALUES ('stopped', 2, 1), ('resumed', 3, 3)) AS phases(phase, cleaned, finished)
WHERE source_file_month BETWEEN '2025-01-01' AND '2025-03-01'
