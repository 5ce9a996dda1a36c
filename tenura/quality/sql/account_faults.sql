-- The rows of `customers`, each with a list of the staging checks that it breaks by itself.
SELECT
    *,
    list_filter([
        if(customer_id IS NULL, 'customer_id:not_null', NULL),
        if(gender IS NULL, 'gender:not_null', NULL),
        if(gender NOT IN ('male', 'female'), 'gender:accepted_values', NULL),
        if(is_senior_citizen IS NULL, 'is_senior_citizen:not_null', NULL),
        if(is_senior_citizen NOT IN (0, 1), 'is_senior_citizen:accepted_values', NULL),
        if(tenure_months IS NULL, 'tenure_months:not_null', NULL),
        if(tenure_months NOT BETWEEN 0 AND 120, 'tenure_months:accepted_range', NULL),
        if(contract_type IS NULL, 'contract_type:not_null', NULL),
        if(contract_type NOT IN ('month-to-month', 'one year', 'two year'), 'contract_type:accepted_values', NULL),
        if(monthly_charges IS NULL, 'monthly_charges:not_null', NULL),
        if(monthly_charges NOT BETWEEN 0 AND 200, 'monthly_charges:accepted_range', NULL),
        if(total_charges NOT BETWEEN 0 AND 100000, 'total_charges:accepted_range', NULL),
        if(internet_service_type NOT IN ('dsl', 'fiber optic'), 'internet_service_type:accepted_values', NULL),
        if(payment_method IS NULL, 'payment_method:not_null', NULL),
        if(payment_method NOT IN (
            'electronic check', 'mailed check', 'bank transfer (automatic)', 'credit card (automatic)'
        ), 'payment_method:accepted_values', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults
FROM customers
