WITH customers AS ${dim_customers}, fact AS ${fct_churn_events},
checked (model_name, column_name, customer_id, amount, highest) AS (
    SELECT 'stg_customers', 'tenure_months', customer_id, CAST(tenure_months AS decimal(14,2)), 120 FROM customers
    UNION ALL SELECT 'stg_customers', 'monthly_charges', customer_id, monthly_charges, 200 FROM customers
    UNION ALL SELECT 'stg_customers', 'total_charges', customer_id, total_charges, 100000 FROM customers
    UNION ALL SELECT 'int_customers_enriched', 'avg_monthly_spend', customer_id, avg_monthly_spend, 500 FROM customers
    UNION ALL SELECT 'fct_churn_events', 'lifetime_revenue', customer_id, lifetime_revenue, NULL FROM fact
    UNION ALL SELECT 'fct_churn_events', 'monthly_revenue_lost', customer_id, monthly_revenue_lost, NULL FROM fact
)
SELECT model_name, column_name, customer_id, amount AS bad_value, if(amount < 0, 'below', 'above') AS side
FROM checked
WHERE amount < 0 OR amount > highest
