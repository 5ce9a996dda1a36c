WITH ranked AS (
    SELECT
        total_charges_imputed AS revenue,
        CAST(10 * (row_number() OVER (ORDER BY revenue DESC) - 1) // count(*) OVER () + 1 AS INT) AS decile
    FROM ${dim_customers}
    WHERE revenue IS NOT NULL
)
SELECT
    decile,
    count(*) AS customers,
    min(revenue) AS min_revenue,
    max(revenue) AS max_revenue,
    CAST(sum(revenue) AS decimal(20,2)) AS total_revenue,
    sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share,
    sum(sum(revenue)) OVER (ORDER BY decile) / nullif(sum(sum(revenue)) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY decile
