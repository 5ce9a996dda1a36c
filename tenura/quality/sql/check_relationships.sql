WITH children AS (
    SELECT 'subscriber_months' AS child_table, customerid AS customer_id FROM subscriber_months
    UNION ALL
    SELECT 'subscriber_changes', customerid FROM subscriber_changes
)
SELECT child_table, customer_id, count(*) AS n_records
FROM children
WHERE customer_id IS NOT NULL AND NOT EXISTS (FROM subscribers WHERE customerid = customer_id)
GROUP BY ALL
