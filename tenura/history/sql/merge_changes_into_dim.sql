WITH deciding AS (FROM ${customer_changes} QUALIFY nth = max(nth) OVER (PARTITION BY customer_id))
FROM ${dim_customers} ANTI JOIN deciding USING (customer_id)
UNION ALL BY NAME
SELECT * EXCLUDE (op, changed_at, captured_at, nth) RENAME (change_id AS last_change_id)
FROM deciding
WHERE op <> 'delete'
