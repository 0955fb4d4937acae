-- uses: fact_millionths
SELECT source_file_month, vendor_key, count(*) AS nb_trips,
    count(*) FILTER (gap = 0) AS nb_balanced, count(*) FILTER (gap > 0) AS nb_over,
    count(*) FILTER (gap < 0) AS nb_under, count(*) - count(gap) AS nb_incomplete,
    CAST(ifnull(sum(gap), 0) AS BIGINT) AS net_gap_cents,
    CAST(ifnull(sum(abs(gap)), 0) AS BIGINT) AS abs_gap_cents
FROM (
    SELECT *,
        round((total_amount - fare_amount - tip_amount - tolls_amount - surcharges_amount) / 1e4)
            AS gap
    FROM fact_millionths
)
GROUP BY ALL
