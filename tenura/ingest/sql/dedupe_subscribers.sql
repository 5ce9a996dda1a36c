SELECT
    * EXCLUDE (clean_id) REPLACE (clean_id AS customer_id),
    count(*) OVER (PARTITION BY clean_id) AS n_records,
    count(DISTINCT staged.customer_id) OVER (PARTITION BY clean_id) AS n_spellings
FROM (SELECT *, upper(trim(customer_id, ' ')) AS clean_id FROM ${stg_customers}) AS staged
WHERE clean_id <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY clean_id
    ORDER BY
        tenure_months DESC NULLS LAST, has_churned DESC, total_charges DESC NULLS LAST,
        gender, is_senior_citizen, has_partner, has_dependents, contract_type, is_paperless_billing, payment_method,
        monthly_charges, has_phone_service, has_multiple_lines, internet_service_type, has_internet_service,
        has_online_security, has_online_backup, has_device_protection, has_tech_support, has_streaming_tv,
        has_streaming_movies
)
