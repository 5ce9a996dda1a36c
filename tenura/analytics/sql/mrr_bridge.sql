WITH now AS (
    SELECT
        snapshot_month,
        customer_id,
        NOT has_churned AS is_active,
        if(has_churned, 0, coalesce(monthly_charges, 0)) AS revenue,
        snapshot_month = min(snapshot_month) OVER (PARTITION BY customer_id) AS is_first
    FROM ${monthly_dim_customers}
), earlier AS (
    SELECT * REPLACE (CAST(snapshot_month + INTERVAL 1 MONTH AS DATE) AS snapshot_month) FROM now
), movements AS (
    SELECT
        snapshot_month,
        earlier.revenue AS opening,
        now.revenue AS closing,
        coalesce(closing, 0) - coalesce(opening, 0) AS amount,
        CASE
            WHEN now.is_active AND earlier.is_active THEN if(amount > 0, 'expansion', 'contraction')
            WHEN now.is_active THEN if(now.is_first, 'new', 'returning')
            WHEN earlier.is_active THEN if(closing IS NULL, 'missing', 'churned')
        END AS kind
    FROM now FULL JOIN earlier USING (snapshot_month, customer_id)
), months AS (
    SELECT
        snapshot_month,
        sum(opening) AS opening_mrr,
        sum(if(kind = 'new', amount, 0)) AS new_mrr,
        sum(if(kind = 'returning', amount, 0)) AS returning_mrr,
        sum(if(kind = 'expansion', amount, 0)) AS expansion_mrr,
        sum(if(kind = 'contraction', amount, 0)) AS contraction_mrr,
        sum(if(kind = 'churned', amount, 0)) AS churned_mrr,
        sum(if(kind = 'missing', amount, 0)) AS missing_mrr,
        sum(closing) AS closing_mrr
    FROM movements
    GROUP BY snapshot_month
)
SELECT snapshot_month, COLUMNS('_mrr$')::decimal(20,2) FROM months WHERE opening_mrr + closing_mrr IS NOT NULL
