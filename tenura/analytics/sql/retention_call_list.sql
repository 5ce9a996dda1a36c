SELECT
    customer_id,
    contract_type,
    CAST(row_number() OVER (
        PARTITION BY contract_type ORDER BY churn_risk_score DESC, monthly_charges DESC NULLS LAST, customer_id
    ) AS INT) AS call_order,
    churn_risk_score, churn_risk_label, monthly_charges, tenure_months
FROM ${reachable_at_risk}
QUALIFY call_order <= 100
