WITH declared (check_name, column_names) AS (
    VALUES
        ('unique', ['customer_id', 'customerid']),
        ('not_null', [
            'customerid', 'customer_id', 'gender', 'is_senior_citizen', 'tenure_months', 'contract_type',
            'monthly_charges', 'has_churned', 'payment_method'
        ]),
        ('accepted_values', [
            'gender', 'is_senior_citizen', 'contract_type', 'internet_service_type', 'payment_method'
        ]),
        ('accepted_range', ['tenure_months', 'monthly_charges', 'total_charges'])
), found AS (
    SELECT column_name, check_name FROM ${staged_faults} WHERE check_name <> 'accepted_values'
    UNION ALL SELECT column_name, 'accepted_values' FROM ${check_accepted_values}
    UNION ALL SELECT unnest(['customer_id', 'customerid']), 'unique' FROM ${check_unique}
    UNION ALL SELECT 'customerid', 'not_null' FROM subscribers WHERE customerid IS NULL
)
SELECT
    if(column_name = 'customerid', 'subscribers', 'stg_customers') AS model_name,
    column_name,
    check_name,
    count(found.check_name) AS failures,
    count(found.check_name) = 0 AS passed
FROM (SELECT check_name, unnest(column_names) AS column_name FROM declared)
LEFT JOIN found USING (column_name, check_name)
GROUP BY ALL
