WITH accounts AS (
    FROM campaign_outcomes
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY recorded_at DESC, record_id DESC) = 1
), participants AS (
    SELECT
        lower(trim(offer, ' ')) AS offer,
        lower(trim(arm, ' ')) AS arm,
        unnest([churn_risk_label, 'all']) AS churn_risk_label,
        CAST(left_next_month AS INT) AS has_left,
        if(left_next_month, monthly_charges, 0) AS lost
    FROM ${derived_accounts}
)
SELECT
    offer,
    churn_risk_label,
    count(*) FILTER (arm = 'treated') AS treated_customers,
    count(*) FILTER (arm = 'control') AS control_customers,
    avg(has_left) FILTER (arm = 'treated') AS treated_churn_rate,
    avg(has_left) FILTER (arm = 'control') AS control_churn_rate,
    CAST(coalesce(sum(lost) FILTER (arm = 'treated'), 0) AS decimal(20,2)) AS treated_mrr_lost,
    CAST(coalesce(sum(lost) FILTER (arm = 'control'), 0) AS decimal(20,2)) AS control_mrr_lost,
    control_churn_rate - treated_churn_rate AS lift,
    sqrt(
        treated_churn_rate * (1 - treated_churn_rate) / treated_customers
        + control_churn_rate * (1 - control_churn_rate) / control_customers
    ) AS standard_error
FROM participants
WHERE arm IN ('treated', 'control') AND offer IS NOT NULL AND has_left IS NOT NULL
GROUP BY offer, churn_risk_label
