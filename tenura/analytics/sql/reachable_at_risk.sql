-- The active customers at high or critical risk whose id occurs once.
FROM ${dim_customers}
QUALIFY count(customer_id) OVER (PARTITION BY customer_id) = 1 AND NOT has_churned AND churn_risk_score > 5
