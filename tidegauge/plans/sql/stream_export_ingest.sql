-- uses: export_file_choice, export_records
SELECT folder, stem, file_id, file_name, coalesce(max(record_no), 0) AS records
FROM export_file_choice LEFT JOIN export_records USING (folder, stem)
WHERE file_id IS NOT NULL
GROUP BY ALL
