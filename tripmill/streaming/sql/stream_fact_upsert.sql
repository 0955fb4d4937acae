-- uses: fct_trips
FROM fct_trips
