WITH verdicts AS (
    SELECT unnest([
        ('total_in_range', count(total_charges), count(*) FILTER (total_charges NOT BETWEEN 0 AND 100000)),
        ('spend_in_range', count(avg_monthly_spend), count(*) FILTER (avg_monthly_spend NOT BETWEEN 0 AND 500)),
        ('total_present', count(*) FILTER (tenure_months > 0),
            count(*) FILTER (tenure_months > 0 AND total_charges IS NULL)),
        ('lines_need_phone', count(*) FILTER (NOT has_phone_service),
            count(has_multiple_lines) FILTER (NOT has_phone_service))
    ]::STRUCT(check_name VARCHAR, rows_in_scope BIGINT, failures BIGINT)[], recursive := TRUE)
    FROM ${int_customers_enriched}
)
SELECT *, failures = 0 AS passed FROM verdicts
