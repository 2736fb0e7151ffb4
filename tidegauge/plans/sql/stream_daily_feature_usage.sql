SELECT usage_date, feature_name, count(*) AS event_count,
       count(*) FILTER (is_beta_feature) AS beta_events,
       coalesce(sum(usage_count), 0)::BIGINT AS uses,
       coalesce(sum(usage_duration_secs), 0)::BIGINT AS duration_secs,
       coalesce(sum(error_count), 0)::BIGINT AS errors
FROM (SELECT DISTINCT * FROM feature_usage WHERE usage_date IS NOT NULL)
GROUP BY usage_date, feature_name
