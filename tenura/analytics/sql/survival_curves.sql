WITH steps AS (
    SELECT
        contract_type,
        tenure_months,
        CAST(sum(count(*)) OVER (PARTITION BY contract_type ORDER BY tenure_months DESC) AS BIGINT) AS at_risk,
        count(*) FILTER (has_churned) AS churned,
        count(*) FILTER (NOT has_churned) AS censored
    FROM ${dim_customers}
    WHERE tenure_months >= 0
    GROUP BY contract_type, tenure_months
)
SELECT
    *,
    churned / at_risk AS hazard,
    product(1 - churned / at_risk) OVER (PARTITION BY contract_type ORDER BY tenure_months) AS survival
FROM steps
