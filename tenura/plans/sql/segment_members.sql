-- Each row of `customers` once for every report dimension.
FROM customers
UNPIVOT INCLUDE NULLS (segment_value FOR segment_dimension IN (
    contract_type, tenure_segment, internet_service_type, monthly_charges_tier, payment_method, churn_risk_label
))
