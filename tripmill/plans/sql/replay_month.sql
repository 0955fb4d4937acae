-- The quality mart shows the months that were flagged when it was last rebuilt.
-- uses: backfill_months, flag_trips, fct_trips, mart_daily_revenue, mart_data_quality
WITH runs AS (
    SELECT source_file_month, outcome = 'published' AS published,
        bool_or(published) OVER (ORDER BY source_file_month DESC) AS shown_before,
        shown_before OR bool_or(published AND month(source_file_month) = 2) OVER () AS shown_after
    FROM backfill_months
    WHERE source_file_month BETWEEN '2025-01-01' AND '2025-03-01' AND nb_flagged > 0
), facts AS (FROM fct_trips JOIN runs USING (source_file_month) WHERE published)
SELECT table_name, nb_rows AS rows_before, nb_rows AS rows_after, revenue AS revenue_before,
    revenue AS revenue_after
FROM (
    SELECT 'raw', count(*), sum(total_amount) FROM yellow_tripdata
    UNION ALL
    SELECT 'flagged', count(*), sum(total_amount)
    FROM flag_trips JOIN runs USING (source_file_month)
    UNION ALL
    SELECT unnest(['enriched', 'fct_trips']), count(*), sum(total_amount) FROM facts
    UNION ALL
    SELECT 'mart_zone_hourly_demand', count(*), sum(total_revenue)
    FROM (
        SELECT round(sum(round(total_amount * 1e6)) / 1e4) / 100 AS total_revenue
        FROM facts GROUP BY pickup_zone_key, pickup_hour, is_weekend
    )
    UNION ALL
    SELECT 'mart_daily_revenue', count(*), sum(total_revenue)
    FROM mart_daily_revenue WHERE full_date IN (SELECT pickup_date FROM facts)
) AS totals(table_name, nb_rows, revenue)
UNION ALL
SELECT 'mart_data_quality', count(*) FILTER (shown_before), count(*) FILTER (shown_after),
    NULL, NULL
FROM mart_data_quality JOIN runs USING (source_file_month)
