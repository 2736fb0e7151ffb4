-- uses: spans
-- Every month from the first start to the last start or end.
SELECT unnest(generate_series(
           min(start_month), max(greatest(start_month, end_month)), INTERVAL 1 MONTH
       ))::DATE AS month
FROM spans
