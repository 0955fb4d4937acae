-- uses: fct_trips
SELECT source_file_month, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
    sum(total_amount) FILTER (stays) AS revenue_after
FROM (
    SELECT *, CASE source_file_month
        WHEN '2025-02-01' THEN ifnull(trip_distance_miles, 0) <= 10
        WHEN '2025-03-01' THEN false
        ELSE true END AS stays
    FROM fct_trips
)
GROUP BY ALL
