WITH departures AS (
    SELECT *, won_back_at <= churned_at + INTERVAL 1440 HOURS AS returned
    FROM ${stream_churn_events}
    WHERE churned_at + INTERVAL 1440 HOURS <= (SELECT max(changed_at) FROM subscriber_changes)
)
SELECT
    contract_at_churn AS contract_type,
    count(*) AS churned_spells,
    count(*) FILTER (returned) AS won_back,
    CAST(coalesce(sum(monthly_revenue_lost), 0) AS decimal(20,2)) AS mrr_lost,
    CAST(coalesce(sum(monthly_revenue_lost) FILTER (returned), 0) AS decimal(20,2)) AS mrr_won_back,
    ${100 * won_back / churned_spells AS decimal(5,2)} AS win_back_pct
FROM departures
GROUP BY contract_at_churn
