-- uses: delivered_row_counts
SELECT calls.*
FROM delivered_row_counts, LATERAL (VALUES
    (1, '2025-06', 'loaded', standard, standard, standard),
    (2, '2025-06', 'skipped', 0, standard, standard),
    (3, '2025-13', 'bad_month', 0, 0, standard),
    (4, '2025-6', 'bad_month', 0, 0, standard),
    (5, '2024-10', 'loaded', legacy, legacy, standard + legacy),
    (6, '2025-08', 'no_file', 0, 0, standard + legacy)
) AS calls(call_no, month_arg, outcome, rows_added, file_rows, raw_rows)
