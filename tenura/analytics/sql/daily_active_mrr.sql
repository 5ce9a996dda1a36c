WITH changes AS ${customer_changes}, states AS (
    SELECT *, changed_at::DATE AS since, lead(changed_at::DATE) OVER (PARTITION BY customer_id ORDER BY nth) AS until
    FROM changes
    QUALIFY op <> 'delete'
    UNION ALL BY NAME
    SELECT start.*, changed_at::DATE AS until
    FROM ${dim_customers} AS start LEFT JOIN (FROM changes WHERE nth = 1) USING (customer_id)
), days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE AS as_of_date
    FROM subscriber_changes
)
SELECT
    as_of_date,
    count(has_churned) AS active_customers,
    CAST(coalesce(sum(monthly_charges), 0) AS decimal(20,2)) AS active_mrr,
    CAST(coalesce(sum(monthly_charges) FILTER (churn_risk_score > 5), 0) AS decimal(20,2)) AS mrr_at_risk
FROM days
LEFT JOIN (FROM states WHERE NOT has_churned)
    ON as_of_date >= coalesce(since, '-infinity') AND as_of_date < coalesce(until, 'infinity')
GROUP BY as_of_date
