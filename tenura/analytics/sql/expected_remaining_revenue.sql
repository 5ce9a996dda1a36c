WITH curve AS (SELECT [contract_type] AS contract, tenure_months, survival FROM ${survival_curves}),
outlook AS (
    SELECT today.contract, today.tenure_months AS tenure, sum(later.survival / today.survival) AS expected_months
    FROM (SELECT *, tenure_months + unnest(range(1, 25)) AS future FROM curve WHERE survival > 0) AS today
    ASOF JOIN curve AS later ON later.contract = today.contract AND future >= later.tenure_months
    GROUP BY ALL
)
SELECT
    customer_id, contract_type, tenure_months, monthly_charges, expected_months,
    expected_months * monthly_charges AS expected_revenue
FROM ${dim_customers} JOIN outlook ON contract = [contract_type] AND tenure = tenure_months
WHERE NOT has_churned
