-- uses: mart_daily_revenue
FROM mart_daily_revenue
