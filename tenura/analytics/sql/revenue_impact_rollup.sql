SELECT
    CAST(3 - GROUPING(contract_at_churn) - GROUPING(tenure_segment_at_churn) - GROUPING(churn_risk_label) AS INT)
        AS level_no,
    contract_at_churn,
    tenure_segment_at_churn,
    churn_risk_label,
    count(*) AS churn_events,
    CAST(sum(monthly_revenue_lost) AS decimal(20,2)) AS monthly_revenue_lost,
    CAST(sum(estimated_contract_revenue_lost) AS decimal(20,2)) AS estimated_contract_revenue_lost,
    CAST(sum(lifetime_revenue) AS decimal(20,2)) AS lifetime_revenue,
    ${sum(annualised_ltv) / count(annualised_ltv) AS decimal(14,2)} AS avg_annualised_ltv
FROM ${fct_churn_events}
GROUP BY ROLLUP (contract_at_churn, tenure_segment_at_churn, churn_risk_label)
HAVING count(*) > 0
