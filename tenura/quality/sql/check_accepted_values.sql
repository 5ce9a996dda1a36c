SELECT
    column_name,
    MAP {
        'gender': gender,
        'is_senior_citizen': is_senior_citizen::VARCHAR,
        'contract_type': contract_type,
        'internet_service_type': internet_service_type,
        'payment_method': payment_method
    }[column_name] AS bad_value,
    count(*) AS n_records
FROM ${staged_faults}
WHERE check_name = 'accepted_values'
GROUP BY ALL
