WITH observations AS (
    FROM (
        SELECT has_churned, COLUMNS([
            'gender', 'is_senior_citizen', 'household_type', 'tenure_segment', 'contract_type',
            'is_paperless_billing', 'payment_method', 'internet_service_type', 'has_online_security',
            'has_tech_support', 'total_services_subscribed', 'monthly_charges_tier'
        ])::VARCHAR
        FROM ${dim_customers}
    )
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE (has_churned))))
), cells AS (
    SELECT
        column_name,
        count(*) AS category_rows,
        unnest([TRUE, FALSE]) AS outcome,
        unnest([count(*) FILTER (has_churned), count(*) FILTER (NOT has_churned)]) AS observed
    FROM observations
    GROUP BY column_name, category
), expectations AS (
    SELECT
        *,
        category_rows * sum(observed) OVER (PARTITION BY column_name, outcome)
            / sum(observed) OVER (PARTITION BY column_name) AS expected
    FROM cells
)
SELECT
    column_name,
    count(*) // 2 AS n_values,
    sum(if(expected > 0, (observed - expected) ** 2 / expected, 0)) AS chi_square,
    sqrt(chi_square / sum(observed)) AS cramers_v
FROM expectations
GROUP BY column_name
