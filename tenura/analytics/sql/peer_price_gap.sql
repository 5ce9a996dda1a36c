SELECT
    customer_id,
    monthly_charges,
    count(*) OVER plan AS peers,
    CAST(median(CAST(monthly_charges AS DOUBLE)) OVER plan AS decimal(12,3)) AS peer_median,
    CAST(monthly_charges - peer_median AS decimal(12,3)) AS price_gap,
    rank() OVER (plan ORDER BY monthly_charges) - 1 AS cheaper_peers
FROM ${dim_customers}
WHERE NOT has_churned AND monthly_charges IS NOT NULL
WINDOW plan AS (
    PARTITION BY
        contract_type, internet_service_type, has_phone_service, has_multiple_lines, has_internet_service,
        has_online_security, has_online_backup, has_device_protection, has_tech_support, has_streaming_tv,
        has_streaming_movies
)
