WITH customers AS ${monthly_dim_customers}, rates AS (
    SELECT
        snapshot_month,
        segment_dimension,
        segment_value,
        count(*) AS total_customers,
        count(*) FILTER (has_churned) AS churned_customers,
        CAST(coalesce(sum(monthly_charges) FILTER (has_churned), 0) AS decimal(20,2)) AS churned_mrr,
        ${100 * churned_customers / total_customers AS decimal(5,2)} AS churn_rate_pct
    FROM ${segment_members}
    GROUP BY snapshot_month, segment_dimension, segment_value
)
SELECT rates.*, CAST(rates.churn_rate_pct - earlier.churn_rate_pct AS decimal(5,2)) AS change_pct_points
FROM rates
LEFT JOIN rates AS earlier
    ON earlier.snapshot_month + INTERVAL 1 MONTH = rates.snapshot_month
    AND earlier.segment_dimension = rates.segment_dimension
    AND earlier.segment_value IS NOT DISTINCT FROM rates.segment_value
