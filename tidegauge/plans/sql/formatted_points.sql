-- uses: banded_points
-- The digits come from a number's binary value, scaled by 2 ** 62 into an exact integer.
WITH changed AS (
    SELECT *, value - lag(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY period)
                  AS change
    FROM banded_points
    WHERE metric IS NOT NULL
), scaled AS (
    SELECT series_id, period_start, value_format, kind, number < 0 AS is_negative,
           CASE value_format WHEN 'integer' THEN 1 WHEN 'currency' THEN 1
                             WHEN 'percent' THEN 10 ELSE 100 END AS scale,
           floor(abs(if(scale = 10, 100 * number, number)) * 2 ** 62)::HUGEINT * scale AS exact,
           (exact + (1::HUGEINT << 61) - (is_negative AND scale = 1)::INT) >> 62 AS digits
    FROM changed, LATERAL (VALUES ('value', value), ('change', abs(change))) t(kind, number)
), texts AS (
    SELECT *,
           if(value_format = 'currency', '$', '') || if(is_negative, '-', '')
           || CASE scale WHEN 1 THEN printf('%,d', digits::BIGINT)
                         WHEN 10 THEN printf('%d.%d%%', digits // 10, digits % 10)
                         ELSE printf('%d.%02d', digits // 100, digits % 100) END AS text
    FROM scaled
)
SELECT series_id, period_start,
       coalesce(label, MAP {
           'mrr': 'MRR', 'arr': 'ARR', 'arpu': 'ARPU', 'ltv': 'LTV', 'churned_mrr': 'Churned MRR',
           'mrr_growth_rate': 'MRR Growth', 'arpu_growth_rate': 'ARPU Growth',
           'active_customer_growth_rate': 'Customer Growth',
           'customer_churn_rate': 'Customer Churn', 'revenue_churn_rate': 'Revenue Churn'
       }[metric], array_to_string([
           upper(run[1]) || lower(run[2:])
           FOR run IN regexp_extract_all(replace(metric, '_', ' '), '\pL+|\PL+')
       ], '')) AS metric_name,
       coalesce(v.text, 'n/a') AS value_text,
       coalesce(['-', '', '+'][sign(change)::INT + 2] || c.text, 'n/a') AS change_text,
       replace(signal, '_', ' ') AS signal_text
FROM changed
JOIN (SELECT * FROM texts WHERE kind = 'value') v USING (series_id, period_start)
JOIN (SELECT * FROM texts WHERE kind = 'change') c USING (series_id, period_start)
