-- uses: delivered_row_counts
SELECT steps.*
FROM delivered_row_counts, LATERAL (VALUES
    (1, standard + legacy, standard + legacy, 2::BIGINT),
    (2, 0, legacy, 2),
    (3, 0, legacy, 2),
    (4, 0, 0, 0),
    (5, standard + legacy, standard + legacy, 2)
) AS steps(step_no, rows_added, raw_rows, files_loaded)
