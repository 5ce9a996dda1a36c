WITH counts AS (
    SELECT 'int_customers_enriched' AS model_name, MAP {
        'customer_id:unique': count(DISTINCT customer_id) FILTER (same_id > 1),
        'customer_id:not_null': count(*) - count(customer_id),
        'tenure_segment:not_null': count(*) - count(tenure_segment),
        'contract_length_months:not_null': count(*) - count(contract_length_months),
        'is_auto_pay:not_null': count(*) - count(is_auto_pay),
        'total_services_subscribed:not_null': count(*) - count(total_services_subscribed),
        'churn_risk_score:not_null': count(*) - count(churn_risk_score),
        'household_type:not_null': count(*) - count(household_type),
        'monthly_charges_tier:not_null': count(*) - count(monthly_charges_tier),
        'tenure_segment:accepted_values': count(DISTINCT tenure_segment)
            FILTER (tenure_segment NOT IN ('new', 'early', 'developing', 'established', 'loyal')),
        'contract_length_months:accepted_values': count(DISTINCT contract_length_months)
            FILTER (contract_length_months NOT IN (1, 12, 24)),
        'household_type:accepted_values': count(DISTINCT household_type)
            FILTER (household_type NOT IN ('family', 'couple', 'single_parent', 'single')),
        'monthly_charges_tier:accepted_values': count(DISTINCT monthly_charges_tier)
            FILTER (monthly_charges_tier NOT IN ('low', 'medium', 'high', 'premium')),
        'total_services_subscribed:accepted_range': count(*) FILTER (total_services_subscribed NOT BETWEEN 0 AND 9),
        'churn_risk_score:accepted_range': count(*) FILTER (churn_risk_score NOT BETWEEN 0 AND 11),
        'avg_monthly_spend:accepted_range': count(*) FILTER (avg_monthly_spend NOT BETWEEN 0 AND 500)
    } AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS same_id FROM ${int_customers_enriched})
)
FROM ${check_results}
