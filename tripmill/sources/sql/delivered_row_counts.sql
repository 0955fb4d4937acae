SELECT (SELECT count(*) FROM trip_file_standard) AS standard,
    (SELECT count(*) FROM trip_file_legacy) AS legacy,
    (SELECT count(*) FROM trip_file_damaged) AS damaged
