WITH deciding AS (FROM ${customer_changes} QUALIFY nth = max(nth) OVER (PARTITION BY customer_id))
SELECT
    deciding.customer_id,
    living.* EXCLUDE (
        customer_id, change_id, op, changed_at, captured_at, nth, customer_sk, tenure_segment,
        contract_length_months, contract_term_label, is_auto_pay, total_charges_imputed, avg_monthly_spend,
        implied_annual_discount, total_services_subscribed, household_type, monthly_charges_tier
    ),
    deciding.op = 'delete' AS is_deleted,
    deciding.change_id AS last_change_id,
    deciding.changed_at AS last_changed_at
FROM deciding LEFT JOIN deciding AS living ON living.change_id = deciding.change_id AND living.op <> 'delete'
