FROM ${stg_customers} WHERE customer_id IS NOT NULL
