-- uses: delivered_row_counts, bad_value_report
SELECT loads.* EXCLUDE (if_damaged)
FROM delivered_row_counts, LATERAL (VALUES
    (true, 1, 'loaded', legacy, legacy, 1::BIGINT),
    (true, 2, 'aborted', 0, legacy, 1),
    (true, 3, 'loaded', standard, legacy + standard, 2),
    (false, 1, 'loaded', legacy, legacy, 1),
    (false, 2, 'loaded', standard + damaged, legacy + standard + damaged, 3),
    (false, 3, 'skipped', 0, legacy + standard + damaged, 3)
) AS loads(if_damaged, load_no, outcome, rows_added, raw_rows, files_loaded)
WHERE if_damaged = EXISTS (FROM bad_value_report)
