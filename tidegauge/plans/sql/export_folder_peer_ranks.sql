-- uses: export_folder_metrics
WITH monthly AS (
    SELECT *, arg_max(starting_customers, month) OVER (PARTITION BY folder) AS customers
    FROM export_folder_metrics
), latest AS (
    SELECT folder, metric, month, value, better,
           if(customers < 20, 'small', if(customers < 200, 'medium', 'large')) AS size_band
    FROM {main_metrics}
    WHERE value IS NOT NULL
    QUALIFY month = max(month) OVER (PARTITION BY folder, metric)
)
SELECT own.folder, metric, own.month, own.value, size_band, count(*) AS peers,
       1 + count(*) FILTER ((peer.value - own.value) * own.better > 1e-9) AS place,
       (peers - place) / nullif(peers - 1, 0) AS percentile
FROM latest own JOIN latest peer USING (metric, size_band)
GROUP BY 1, 2, 3, 4, 5
