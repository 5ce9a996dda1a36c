WITH monthly AS ${monthly_dim_customers}, followed AS (
    SELECT
        CAST(earlier.snapshot_month + INTERVAL 1 MONTH AS DATE) AS snapshot_month,
        earlier.contract_type,
        coalesce(earlier.monthly_charges, 0) AS opening,
        if(NOT later.has_churned, coalesce(later.monthly_charges, 0), 0) AS closing
    FROM monthly AS earlier
    LEFT JOIN monthly AS later
        ON later.customer_id = earlier.customer_id AND later.snapshot_month = earlier.snapshot_month + INTERVAL 1 MONTH
    WHERE NOT earlier.has_churned
)
SELECT
    snapshot_month,
    contract_type,
    count(*) AS opening_customers,
    CAST(sum(opening) AS decimal(20,2)) AS opening_mrr,
    CAST(sum(least(opening, closing)) AS decimal(20,2)) AS gross_retained_mrr,
    CAST(sum(closing) AS decimal(20,2)) AS net_retained_mrr,
    ${100 * gross_retained_mrr / opening_mrr AS decimal(20,2)} AS gross_retention_pct,
    ${100 * net_retained_mrr / opening_mrr AS decimal(20,2)} AS net_retention_pct
FROM followed
WHERE snapshot_month IN (SELECT snapshot_month FROM monthly)
GROUP BY snapshot_month, contract_type
