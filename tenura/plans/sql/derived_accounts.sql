-- The dimension's columns for the rows of `accounts`, with any columns of its own.
SELECT
    COLUMNS(lambda name: NOT ends_with(name, '_points')),
    md5(coalesce(customer_id, '_surrogate_key_null_')) AS customer_sk,
    CASE
        WHEN tenure_months = 0 THEN 'new'
        WHEN tenure_months BETWEEN 1 AND 12 THEN 'early'
        WHEN tenure_months BETWEEN 13 AND 24 THEN 'developing'
        WHEN tenure_months BETWEEN 25 AND 48 THEN 'established'
        ELSE 'loyal'
    END AS tenure_segment,
    MAP {'month-to-month': 1, 'one year': 12, 'two year': 24}[contract_type] AS contract_length_months,
    MAP {1: 'short-term', 12: 'medium-term', 24: 'long-term'}[contract_length_months] AS contract_term_label,
    payment_method IN ('bank transfer (automatic)', 'credit card (automatic)') IS TRUE AS is_auto_pay,
    ifnull(total_charges, monthly_charges) AS total_charges_imputed,
    ${total_charges_imputed / tenure_months::BIGINT AS decimal(10,2)} AS avg_monthly_spend,
    CAST(12 * monthly_charges - total_charges_imputed AS decimal(14,2)) AS implied_annual_discount,
    CAST(len(list_filter([
        has_phone_service, has_multiple_lines, has_internet_service, has_online_security, has_online_backup,
        has_device_protection, has_tech_support, has_streaming_tv, has_streaming_movies
    ], lambda held: held)) AS INT) AS total_services_subscribed,
    if(has_partner, if(has_dependents, 'family', 'couple'), if(has_dependents, 'single_parent', 'single'))
        AS household_type,
    if(monthly_charges < 65, if(monthly_charges < 35, 'low', 'medium'), if(monthly_charges < 90, 'high', 'premium'))
        AS monthly_charges_tier
FROM ${scored_accounts}
