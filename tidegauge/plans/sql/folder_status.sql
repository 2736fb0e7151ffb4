-- uses: export_headers, export_column_roles, export_subscription_rows, export_churn_rows
SELECT DISTINCT folder, CASE
    WHEN folder IN (SELECT folder FROM export_file_choice WHERE file_id IS NULL)
        THEN 'missing_file'
    WHEN folder IN (SELECT folder FROM export_headers WHERE list_unique(headers) < len(headers))
        THEN 'duplicate_header'
    WHEN folder IN (
        SELECT folder FROM export_column_roles
        WHERE column_name IS NULL AND (role = 'date' OR stem = 'subscription' AND role != 'end')
    ) THEN 'missing_column'
    WHEN folder IN (SELECT folder FROM export_subscription_rows WHERE bad_date)
      OR folder IN (SELECT folder FROM export_churn_rows WHERE bad_date)
        THEN 'bad_date'
    WHEN folder NOT IN (SELECT folder FROM export_subscription_rows WHERE start_date IS NOT NULL)
        THEN 'no_start'
    ELSE 'ok' END AS status
FROM export_files
