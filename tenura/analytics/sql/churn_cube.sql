SELECT
    CAST(GROUPING(
        contract_type, tenure_segment, internet_service_type, monthly_charges_tier, payment_method, churn_risk_label
    ) AS INT) AS rolled_up,
    contract_type, tenure_segment, internet_service_type, monthly_charges_tier, payment_method, churn_risk_label,
    count(*) AS total_customers,
    count(*) FILTER (has_churned) AS churned_customers,
    ${100 * churned_customers / total_customers AS decimal(5,2)} AS churn_rate_pct,
    CAST(coalesce(sum(monthly_charges) FILTER (NOT has_churned), 0) AS decimal(20,2)) AS active_mrr,
    CAST(coalesce(sum(monthly_charges) FILTER (has_churned), 0) AS decimal(20,2)) AS churned_mrr
FROM ${dim_customers}
GROUP BY CUBE (
    contract_type, tenure_segment, internet_service_type, monthly_charges_tier, payment_method, churn_risk_label
)
HAVING count(*) > 0
