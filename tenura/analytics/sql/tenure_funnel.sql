SELECT
    contract_type,
    stage.number AS stage_no,
    stage.name AS tenure_segment,
    count(*) FILTER (tenure_months >= stage.first_month) AS reached,
    count(*) FILTER (own_stage = stage.name AND has_churned) AS churned_in_stage,
    count(*) FILTER (own_stage = stage.name AND NOT has_churned) AS active_in_stage,
    CAST(coalesce(sum(monthly_charges) FILTER (own_stage = stage.name AND has_churned), 0) AS decimal(20,2))
        AS mrr_lost,
    ${100 * churned_in_stage / reached AS decimal(5,2)} AS drop_off_pct
FROM (
    SELECT
        * RENAME (tenure_segment AS own_stage),
        unnest(CAST(
            [(1, 'new', 0), (2, 'early', 1), (3, 'developing', 13), (4, 'established', 25), (5, 'loyal', 49)]
            AS STRUCT(number INT, name VARCHAR, first_month INT)[]
        )) AS stage
    FROM ${dim_customers}
    WHERE tenure_months >= 0
)
GROUP BY contract_type, stage
