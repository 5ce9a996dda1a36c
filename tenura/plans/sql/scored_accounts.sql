-- The cleaned `accounts` with the points of each risk rule, the score and its label.
SELECT
    *,
    coalesce(MAP {'month-to-month': 3, 'one year': 1}[contract_type], 0) AS contract_points,
    if(tenure_months < ${short_tenure = 12}, 2, 0) AS tenure_points,
    if(monthly_charges > ${high_charge = 70}, 2, 0) AS charge_points,
    if(has_online_security, 0, 1) AS security_points,
    if(has_tech_support, 0, 1) AS support_points,
    if(payment_method NOT IN ('bank transfer (automatic)', 'credit card (automatic)'), 1, 0) AS payment_points,
    if(is_senior_citizen = 1 AND internet_service_type = 'fiber optic', 1, 0) AS senior_fiber_points,
    contract_points + tenure_points + charge_points + security_points + support_points + payment_points
        + senior_fiber_points AS churn_risk_score,
    CASE
        WHEN churn_risk_score <= 2 THEN 'low'
        WHEN churn_risk_score <= 5 THEN 'medium'
        WHEN churn_risk_score <= 8 THEN 'high'
        ELSE 'critical'
    END AS churn_risk_label
FROM ${cleaned_accounts}
