SELECT customer_id, has_churned, monthly_charges, service_name, has_service FROM ${customer_services}
