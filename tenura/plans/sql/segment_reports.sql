-- The segment report over `customers`, for each of its batch months.
WITH counted AS (
    SELECT
        batch_month,
        segment_dimension,
        if(segment_dimension = 'internet_service_type', ifnull(segment_value, 'none'), segment_value) AS label,
        count(*) AS total_customers,
        nullif(count(*) FILTER (has_churned), 0) AS churned_customers,
        ${sum(monthly_charges) / count(monthly_charges) AS decimal(10,2)} AS avg_monthly_charges,
        ${sum(tenure_months) / count(tenure_months) AS decimal(12,1)} AS avg_tenure_months,
        ${sum(total_services_subscribed) / count(*) AS decimal(5,2)} AS avg_services
    FROM ${segment_members}
    GROUP BY batch_month, segment_dimension, segment_value
)
SELECT
    * RENAME (label AS segment_value),
    md5(segment_dimension || '-' || ifnull(label, '_surrogate_key_null_')) AS segment_sk,
    total_customers - churned_customers AS retained_customers,
    ${100 * churned_customers / total_customers AS decimal(5,2)} AS churn_rate_pct,
    CAST(100 - churn_rate_pct AS decimal(5,2)) AS retention_rate_pct
FROM counted
