SELECT
    contract_type,
    contract_length_months - tenure_months % contract_length_months AS months_ahead,
    count(*) AS customers,
    count(*) FILTER (churn_risk_score > 5) AS customers_at_risk,
    CAST(coalesce(sum(monthly_charges), 0) AS decimal(20,2)) AS renewing_mrr,
    CAST(coalesce(sum(monthly_charges) FILTER (churn_risk_score > 5), 0) AS decimal(20,2)) AS mrr_at_risk
FROM ${dim_customers}
WHERE NOT has_churned AND tenure_months >= 0 AND contract_length_months IS NOT NULL
GROUP BY ALL
