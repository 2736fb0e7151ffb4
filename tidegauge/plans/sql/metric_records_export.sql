-- uses: monthly_metrics
SELECT * REPLACE (strftime(m.month, '%Y-%m-%d') AS month),
       strftime(min(m.month) OVER (), '%b %Y') AS span_start,
       strftime(max(m.month) OVER (), '%b %Y') AS span_end
FROM monthly_metrics m
