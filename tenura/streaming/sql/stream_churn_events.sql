WITH changes AS (
    SELECT *, customer_id IN (SELECT customer_id FROM ${dim_customers} WHERE has_churned) IS TRUE AS gone_at_start
    FROM ${customer_changes}
    WHERE op <> 'delete'
), customers AS (
    SELECT
        *,
        min(changed_at) FILTER (NOT has_churned) OVER (PARTITION BY customer_id ORDER BY nth DESC) AS won_back_at
    FROM changes
    QUALIFY NOT lag(has_churned, 1, gone_at_start) OVER (PARTITION BY customer_id ORDER BY nth)
)
SELECT change_id, changed_at AS churned_at, won_back_at, fact.* FROM ${departures}
