FROM ${dim_customers} WHERE churn_risk_label = 'critical'
