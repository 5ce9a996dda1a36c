WITH baselines AS (SELECT customer_id, max(churn_risk_score) AS baseline_score FROM ${dim_customers} GROUP BY ALL)
SELECT
    customer_id, change_id, changed_at AS alerted_at, baseline_score, churn_risk_score, churn_risk_label,
    monthly_charges
FROM ${customer_changes} JOIN baselines USING (customer_id)
WHERE baseline_score <= 5 AND op <> 'delete' AND NOT has_churned AND churn_risk_score >= 6
QUALIFY nth = min(nth) OVER (PARTITION BY customer_id)
