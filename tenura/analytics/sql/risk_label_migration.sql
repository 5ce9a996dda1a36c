WITH monthly AS ${monthly_dim_customers}, moves AS (
    SELECT
        now.snapshot_month,
        now.churn_risk_label AS from_state,
        if(later.has_churned, 'churned', coalesce(later.churn_risk_label, 'absent')) AS to_state,
        count(*) AS customers,
        CAST(coalesce(sum(now.monthly_charges), 0) AS decimal(20,2)) AS mrr
    FROM monthly AS now
    LEFT JOIN monthly AS later
        ON later.customer_id = now.customer_id AND later.snapshot_month = now.snapshot_month + INTERVAL 1 MONTH
    WHERE NOT now.has_churned AND now.snapshot_month + INTERVAL 1 MONTH IN (SELECT snapshot_month FROM monthly)
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY snapshot_month, from_state) AS transition_rate FROM moves
