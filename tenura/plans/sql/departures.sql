-- The churned rows of `customers`, with the fact's own columns added.
WITH spend AS (
    SELECT
        *,
        CAST(total_charges_imputed * 100 AS HUGEINT) * 100000000000 AS scaled_total,
        (2 * scaled_total + sign(scaled_total) * abs(tenure_months::BIGINT))
            // nullif(2 * tenure_months::BIGINT, 0) AS spend_to_13_places
    FROM customers
    WHERE has_churned
)
SELECT
    *,
    struct_pack(
        customer_sk,
        customer_id,
        months_before_churn := tenure_months,
        tenure_segment_at_churn := tenure_segment,
        contract_at_churn := contract_type,
        monthly_charges_at_churn := monthly_charges,
        lifetime_revenue := total_charges_imputed,
        monthly_revenue_lost := monthly_charges,
        estimated_contract_revenue_lost :=
            CAST((contract_length_months - tenure_months % contract_length_months) * monthly_charges AS decimal(14,2)),
        annualised_ltv := ${12 * spend_to_13_places / 10000000000000 AS decimal(14,2)},
        total_services_subscribed, has_internet_service, internet_service_type, churn_risk_score, churn_risk_label,
        payment_method, is_auto_pay, gender, is_senior_citizen, household_type
    ) AS fact
FROM spend
