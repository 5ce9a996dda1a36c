WITH accounts AS (SELECT * EXCLUDE (row_id, n_records) FROM ${monthly_accounts}),
cells AS (
    FROM (SELECT snapshot_month, COLUMNS(* EXCLUDE (snapshot_month))::VARCHAR FROM ${cleaned_accounts})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_month, customer_id))))
),
earlier AS (SELECT * REPLACE (CAST(snapshot_month + INTERVAL 1 MONTH AS DATE) AS snapshot_month) FROM cells)
SELECT
    snapshot_month,
    column_name,
    count(*) FILTER (cells.customer_id = earlier.customer_id AND cells.text IS NOT DISTINCT FROM earlier.text)
        AS unchanged,
    count(*) FILTER (cells.text <> earlier.text) AS changed,
    count(cells.customer_id) FILTER (cells.text IS NULL AND earlier.text IS NOT NULL) AS became_null,
    count(earlier.customer_id) FILTER (cells.text IS NOT NULL AND earlier.text IS NULL) AS became_filled,
    count(*) - count(earlier.customer_id) AS added_customers,
    count(*) - count(cells.customer_id) AS removed_customers
FROM cells FULL JOIN earlier USING (snapshot_month, customer_id, column_name)
GROUP BY ALL
HAVING count(cells.customer_id) > 0 AND count(earlier.customer_id) > 0
