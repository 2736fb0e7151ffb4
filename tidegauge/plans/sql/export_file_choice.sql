WITH named AS (
    SELECT *, file_name LIKE '%' || stem || '%' AND file_name LIKE '%.csv' AS fits
    FROM export_files, unnest(['subscription', 'churn']) t(stem)
)
SELECT folder, stem,
       first(file_id ORDER BY file_name, file_id DESC) FILTER (fits) AS file_id,
       min(file_name) FILTER (fits) AS file_name,
       count(DISTINCT file_name) FILTER (fits) AS candidate_names
FROM named
GROUP BY folder, stem
