-- Each row of the dimension with the sorted list of the services it holds.
SELECT
    customer_id,
    has_churned,
    coalesce(list(service_name ORDER BY service_name) FILTER (has_service = 1), []) AS held
FROM ${customer_services}
GROUP BY customer_no, customer_id, has_churned
