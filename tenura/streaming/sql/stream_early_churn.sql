WITH changes AS ${customer_changes}
SELECT
    joined.change_id,
    joined.customer_id,
    joined.contract_type,
    joined.churn_risk_score,
    joined.changed_at AS joined_at,
    min(gone.changed_at) AS churned_at,
    CASE
        WHEN churned_at IS NOT NULL THEN 'churned'
        WHEN joined.changed_at + INTERVAL 2160 HOURS <= (SELECT max(changed_at) FROM subscriber_changes) THEN 'stayed'
        ELSE 'open'
    END AS outcome
FROM (FROM changes WHERE op = 'insert') AS joined
LEFT JOIN (FROM changes WHERE has_churned AND op <> 'delete') AS gone
    ON gone.customer_id = joined.customer_id
    AND gone.changed_at BETWEEN joined.changed_at AND joined.changed_at + INTERVAL 2160 HOURS
GROUP BY joined.change_id, joined.customer_id, joined.contract_type, joined.churn_risk_score, joined.changed_at
