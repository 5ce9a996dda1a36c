WITH gaps AS (
    SELECT
        *,
        changed_at > lag(changed_at) OVER (PARTITION BY customer_id ORDER BY nth) + INTERVAL 30 MINUTES AS after_gap
    FROM ${customer_changes}
)
SELECT
    customer_id,
    min(changed_at) AS started_at,
    max(changed_at) AS ended_at,
    arg_min(change_id, nth) AS first_change_id,
    arg_max(change_id, nth) AS last_change_id,
    count(*) AS n_changes
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY nth) AS session_no FROM gaps)
GROUP BY customer_id, session_no
HAVING count(*) > 1
