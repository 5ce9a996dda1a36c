WITH plans AS (
    SELECT
        *,
        struct_pack(contract_type, payment_method, total_services_subscribed, monthly_charges, has_churned) AS plan
    FROM ${customer_changes}
), boundaries AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS all_changes
    FROM plans
    WINDOW history AS (PARTITION BY customer_id ORDER BY nth)
    QUALIFY 'delete' IN (op, lag(op) OVER history) OR plan IS DISTINCT FROM lag(plan) OVER history
)
SELECT
    change_id,
    customer_id,
    changed_at AS valid_from,
    lead(changed_at) OVER history AS valid_to,
    plan.*,
    lead(nth, 1, all_changes + 1) OVER history - nth AS n_changes,
    lead(op = 'delete', 1, FALSE) OVER history AS ended_by_delete
FROM boundaries
WINDOW history AS (PARTITION BY customer_id ORDER BY nth)
QUALIFY op <> 'delete'
