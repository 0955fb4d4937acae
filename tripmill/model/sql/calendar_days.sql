SELECT CAST(strftime(day, '%Y%m%d') AS INT) AS date_key, CAST(day AS DATE) AS full_date,
    CAST(year(day) AS INT) AS year, CAST(quarter(day) AS INT) AS quarter,
    CAST(month(day) AS INT) AS month, strftime(day, '%b') AS month_name,
    CAST(day(day) AS INT) AS day_of_month, CAST(isodow(day) AS INT) AS day_of_week_iso,
    strftime(day, '%a') AS day_name, isodow(day) IN (6, 7) AS is_weekend
FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) AS days(day)
