WITH accounts AS (FROM subscribers), rescored AS (
    SELECT
        *,
        churn_risk_score - tenure_points - charge_points
            + if(tenure_months < coalesce(scenario.short_tenure_months, 12), 2, 0)
            + if(monthly_charges > coalesce(scenario.high_monthly_charges, 70), 2, 0) AS score
    FROM (SELECT *, unnest((SELECT list(risk_scenarios) FROM risk_scenarios)) AS scenario FROM ${scored_accounts})
), labels AS (
    SELECT scenario_id, unnest(['low', 'medium', 'high', 'critical']) AS label, unnest(range(4)) AS band
    FROM risk_scenarios
)
SELECT
    scenario_id,
    label AS churn_risk_label,
    count(score) AS total_customers,
    count(*) FILTER (has_churned) AS churned_customers,
    CAST(coalesce(sum(monthly_charges) FILTER (NOT has_churned), 0) AS decimal(20,2)) AS active_mrr,
    count(*) FILTER (rescored.churn_risk_label <> label) AS moved_in
FROM labels LEFT JOIN rescored ON scenario.scenario_id = labels.scenario_id AND score // 3 = band
GROUP BY scenario_id, label
