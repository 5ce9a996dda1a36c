WITH monthly AS ${monthly_dim_customers}, members AS (
    SELECT
        customer_id,
        snapshot_month AS first_seen,
        CAST(snapshot_month - to_months(tenure_months) AS DATE) AS cohort_month
    FROM (FROM monthly QUALIFY snapshot_month = min(snapshot_month) OVER (PARTITION BY customer_id))
    WHERE tenure_months BETWEEN 0 AND 120
)
SELECT
    cohort_month,
    snapshot_month,
    count(*) AS cohort_customers,
    count(*) FILTER (NOT has_churned) AS active_customers,
    count(*) FILTER (has_churned) AS churned_customers,
    CAST(coalesce(sum(monthly_charges) FILTER (NOT has_churned), 0) AS decimal(20,2)) AS active_mrr,
    ${100 * active_customers / cohort_customers AS decimal(5,2)} AS retention_pct
FROM members
JOIN (SELECT DISTINCT snapshot_month FROM monthly) ON snapshot_month >= first_seen
LEFT JOIN monthly USING (customer_id, snapshot_month)
GROUP BY cohort_month, snapshot_month
