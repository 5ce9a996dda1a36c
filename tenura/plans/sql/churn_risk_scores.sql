WITH accounts AS (FROM subscribers)
SELECT customer_id, COLUMNS('_points$'), churn_risk_score, churn_risk_label FROM ${scored_accounts}
