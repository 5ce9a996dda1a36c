WITH months AS (
    SELECT
        customer_id,
        snapshot_month,
        struct_pack(
            contract_type, payment_method, internet_service_type, monthly_charges, churn_risk_label, has_churned
        ) AS tracked
    FROM ${monthly_dim_customers}
), islands AS (
    SELECT
        *,
        12 * year(snapshot_month) + month(snapshot_month)
            - row_number() OVER (PARTITION BY customer_id, tracked ORDER BY snapshot_month) AS island
    FROM months
)
SELECT
    customer_id,
    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY min(snapshot_month)) AS INT) AS version_no,
    min(snapshot_month) AS valid_from,
    CAST(nullif(max(snapshot_month), (SELECT max(snapshot_month) FROM months)) + INTERVAL 1 MONTH AS DATE)
        AS valid_to,
    tracked.*
FROM islands
GROUP BY customer_id, tracked, island
