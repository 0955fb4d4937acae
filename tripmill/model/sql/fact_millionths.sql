-- Facts with their measures as whole millionths, which add up exactly. This SQL therefore holds for
-- amounts of up to six places; the tests hold longer ones to exact fractions.
-- uses: fct_trips
SELECT COLUMNS('_key$'), pickup_date, pickup_hour, is_weekend, source_file_month,
    CAST(round(COLUMNS('_(amount|miles|min|mph|pct)$') * 1e6) AS HUGEINT)
FROM fct_trips
