WITH strata AS (
    SELECT
        service_name,
        avg(has_churned::INT) FILTER (has_service = 1) AS churn_with,
        avg(has_churned::INT) FILTER (has_service = 0) AS churn_without,
        if(count(DISTINCT has_service) = 2, count(has_service), NULL) AS weight
    FROM ${customer_services}
    GROUP BY service_name, contract_type, tenure_segment
)
SELECT
    service_name,
    count(weight) AS strata,
    CAST(coalesce(sum(weight), 0) AS BIGINT) AS customers,
    sum(weight * churn_with) / sum(weight) AS adjusted_churn_with,
    sum(weight * churn_without) / sum(weight) AS adjusted_churn_without
FROM strata
GROUP BY service_name
