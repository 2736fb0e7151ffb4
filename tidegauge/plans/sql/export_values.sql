-- uses: export_records, export_column_roles
-- The text of each role in each data record, and the date that it begins with.
SELECT folder, stem, record_no, role, column_position, fields[column_position] AS text,
       if(regexp_matches(text, '^\d{4}-\d\d-\d\d') AND text NOT LIKE '0000%',
          try_cast(text[:10] AS DATE), NULL) AS day
FROM export_records JOIN export_column_roles USING (folder, stem)
WHERE record_no > 0
