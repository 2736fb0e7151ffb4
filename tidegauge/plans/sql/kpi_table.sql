-- Takes pairs as metric_table does; gives the columns that describe a month by itself.
SELECT month, mrr, arr, active_customers, starting_customers, new_customers, net_customer_adds,
       arpu, customer_churn_rate, revenue_churn_rate, ltv_raw, churned_customers, starting_mrr,
       churned_mrr
FROM {metric_table}
