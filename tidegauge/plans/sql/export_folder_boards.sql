-- uses: export_folder_metrics
WITH monthly AS (SELECT folder AS unit, 1e-9 AS tolerance, * FROM export_folder_metrics)
SELECT * RENAME (unit AS folder) FROM {monthly_board}
