-- uses: flag_trips
SELECT * EXCLUDE (rejection_reason) FROM flag_trips WHERE rejection_reason IS NULL
