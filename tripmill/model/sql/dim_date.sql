-- uses: calendar_days, fct_trips
SELECT *, (SELECT count(*) FROM fct_trips WHERE pickup_date = full_date) AS nb_trips
FROM calendar_days
