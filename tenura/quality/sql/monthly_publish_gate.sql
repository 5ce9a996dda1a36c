WITH customers AS ${monthly_dim_customers}, months AS (
    SELECT snapshot_month, count(*) AS total_rows, count(*) FILTER (len(faults) > 0) AS failing_rows
    FROM ${account_faults}
    GROUP BY snapshot_month
)
SELECT
    *,
    ${100 * failing_rows / total_rows AS decimal(5,2)} AS failing_pct,
    10 * failing_rows <= total_rows AS published,
    max(snapshot_month) FILTER (10 * failing_rows <= total_rows) OVER (ORDER BY snapshot_month) AS served_month
FROM months
