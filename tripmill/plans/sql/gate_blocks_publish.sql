-- uses: backfill_months, mart_daily_revenue, mart_data_quality
WITH runs AS (
    SELECT source_file_month AS month, nb_flagged, nb_facts,
        nb_rejected * 100 < nb_flagged * if(month(month) = 1, 10, 1) AS published
    FROM backfill_months WHERE month IN ('2025-01-01', '2025-02-01')
)
SELECT month AS source_file_month, published,
    unnest(['flagged', 'enriched', 'fct_trips', 'mart_daily_revenue', 'mart_data_quality'])
        AS table_name,
    unnest([
        nb_flagged,
        if(published, nb_facts, 0),
        if(published, nb_facts, 0),
        (SELECT count(*) FROM mart_daily_revenue
            WHERE published AND date_trunc('month', full_date) = month),
        (SELECT count(*) FROM mart_data_quality AS quality
            WHERE quality.source_file_month = month AND nb_flagged > 0 AND rebuilt_since)
    ]) AS nb_rows
FROM (SELECT *, bool_or(published) OVER (ORDER BY month DESC) AS rebuilt_since FROM runs)
