WITH changes AS (FROM ${customer_changes} WHERE op <> 'delete'), edits AS (
    SELECT
        edit.customer_id,
        unnest([
            if(edit.monthly_charges > earlier.monthly_charges, 'price_rise', NULL),
            if(edit.monthly_charges < earlier.monthly_charges, 'price_cut', NULL),
            if(edit.total_services_subscribed > earlier.total_services_subscribed, 'service_added', NULL),
            if(edit.total_services_subscribed < earlier.total_services_subscribed, 'service_dropped', NULL),
            if(edit.contract_type IS DISTINCT FROM earlier.contract_type, 'contract_changed', NULL),
            if(edit.payment_method IS DISTINCT FROM earlier.payment_method, 'payment_changed', NULL)
        ]) AS change_kind,
        departure.changed_at <= edit.changed_at + INTERVAL 1440 HOURS AS is_followed
    FROM changes AS edit
    JOIN changes AS earlier ON earlier.customer_id = edit.customer_id AND earlier.nth = edit.nth - 1
    ASOF LEFT JOIN (FROM changes WHERE has_churned) AS departure
        ON departure.customer_id = edit.customer_id AND edit.nth < departure.nth
    WHERE NOT edit.has_churned
        AND NOT earlier.has_churned
        AND edit.changed_at + INTERVAL 1440 HOURS <= (SELECT max(changed_at) FROM subscriber_changes)
)
SELECT
    change_kind,
    count(*) AS edits,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (is_followed) AS churned_customers,
    churned_customers / customers AS churn_rate
FROM edits
WHERE change_kind IS NOT NULL
GROUP BY change_kind
