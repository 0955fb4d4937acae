-- uses: valid_trips, checked_months
WITH counts AS (SELECT date(pickup_at) AS day, count(*) AS nb_rows FROM valid_trips GROUP BY ALL)
SELECT run_month, full_day_rows, CAST(count(*) FILTER (is_thin) AS INT) AS nb_thin_days,
    min(day) FILTER (is_thin) AS first_thin_day, NOT bool_or(is_thin) AS passed
FROM (
    SELECT *, quantile_cont(nb_rows, 0.95) OVER (PARTITION BY run_month) AS full_day_rows,
        ifnull(nb_rows < full_day_rows / 4, true) AS is_thin
    FROM (
        SELECT run_month, run_month + unnest(range(day(last_day(run_month))))::INT AS day
        FROM checked_months
    ) LEFT JOIN counts USING (day)
)
GROUP BY ALL
