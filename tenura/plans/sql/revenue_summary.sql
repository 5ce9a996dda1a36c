-- The revenue summary over `customers`.
WITH sides AS (
    SELECT
        *,
        if(has_churned, total_charges_imputed, NULL) AS churned_ltv,
        if(has_churned, NULL, total_charges_imputed) AS active_ltv,
        if(has_churned, tenure_months, NULL) AS churned_tenure
    FROM customers
)
SELECT
    count(*) AS total_customers,
    CAST(sum(has_churned::INT) AS BIGINT) AS total_churned,
    total_customers - total_churned AS total_active,
    CAST(sum(monthly_charges) AS decimal(20,2)) AS gross_mrr,
    CAST(sum(monthly_charges) FILTER (NOT has_churned) AS decimal(20,2)) AS active_mrr,
    CAST(sum(monthly_charges) FILTER (has_churned) AS decimal(20,2)) AS churned_mrr,
    CAST(sum(if(has_churned OR churn_risk_score < 6, 0, monthly_charges)) AS decimal(20,2)) AS mrr_at_risk,
    ${100 * mrr_at_risk / active_mrr AS decimal(20,2)} AS pct_mrr_at_risk,
    ${sum(total_charges_imputed) / count(total_charges_imputed) AS decimal(10,2)} AS avg_ltv,
    ${sum(churned_ltv) / count(churned_ltv) AS decimal(10,2)} AS avg_churned_ltv,
    ${sum(active_ltv) / count(active_ltv) AS decimal(10,2)} AS avg_active_ltv,
    ${100 * total_churned / total_customers AS decimal(5,2)} AS overall_churn_rate_pct,
    ${sum(tenure_months) / count(tenure_months) AS decimal(12,1)} AS avg_tenure_months,
    ${sum(churned_tenure) / count(churned_tenure) AS decimal(12,1)} AS avg_churned_tenure_months,
    ${overall_churn_rate_pct / avg_tenure_months AS decimal(10,4)} AS approx_monthly_churn_rate_pct
FROM sides
