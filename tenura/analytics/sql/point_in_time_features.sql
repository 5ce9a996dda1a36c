WITH changes AS MATERIALIZED (
    FROM ${customer_changes}
), feed AS (
    SELECT min(changed_at) AS first_change, max(changed_at) AS last_change FROM subscriber_changes
), month_starts AS (
    SELECT
        *,
        unnest(generate_series(date_trunc('month', first_change)::TIMESTAMP, last_change, INTERVAL 1 MONTH)) AS cut_off
    FROM feed
), known AS (
    SELECT
        *,
        changed_at >= cut_off - INTERVAL 90 DAYS AS is_recent,
        monthly_charges > lag(if(op = 'delete', NULL, monthly_charges)) OVER history AND op <> 'delete' AS is_rise,
        total_services_subscribed < lag(if(op = 'delete', NULL, total_services_subscribed)) OVER history
            AND op <> 'delete' AS is_drop
    FROM changes
    JOIN month_starts ON cut_off >= first_change AND changed_at < cut_off AND captured_at < cut_off
    WINDOW history AS (PARTITION BY cut_off, customer_id ORDER BY nth)
), latest AS (
    SELECT
        *,
        count(*) FILTER (is_recent) OVER customer AS recent_changes,
        count(*) FILTER (is_recent AND is_rise) OVER customer AS price_rises,
        count(*) FILTER (is_recent AND is_drop) OVER customer AS service_drops
    FROM known
    WINDOW customer AS (PARTITION BY cut_off, customer_id)
    QUALIFY nth = max(nth) OVER customer
)
SELECT
    CAST(cut_off AS DATE) AS as_of_date,
    customer_id, contract_type, tenure_months, monthly_charges, churn_risk_score,
    recent_changes, price_rises, service_drops,
    CASE WHEN cut_off + INTERVAL 30 DAYS <= last_change THEN EXISTS (
        FROM changes AS later
        WHERE later.customer_id = latest.customer_id AND later.has_churned AND later.op <> 'delete'
            AND later.changed_at >= cut_off AND later.changed_at < cut_off + INTERVAL 30 DAYS
    ) END AS churned_next
FROM latest
WHERE op <> 'delete' AND NOT has_churned
