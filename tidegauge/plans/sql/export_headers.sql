-- uses: export_records
SELECT folder, stem, [
           trim(regexp_replace(lower(coalesce(field, '')), '[^a-z0-9]+', '_', 'g'), '_')
           FOR field IN fields
       ] AS headers
FROM export_records
WHERE record_no = 0
