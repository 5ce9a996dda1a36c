SELECT
    customer_id,
    contract_type,
    churn_risk_label,
    count(*) OVER stratum AS stratum_customers,
    CAST(ceil(stratum_customers / 10) AS BIGINT) AS sampled_customers
FROM ${reachable_at_risk}
WINDOW stratum AS (PARTITION BY contract_type, churn_risk_label)
QUALIFY row_number() OVER (stratum ORDER BY md5('retention1:' || customer_id), customer_id) <= sampled_customers
