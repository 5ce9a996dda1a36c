WITH erased AS (
    SELECT customerid, TRUE AS is_erased
    FROM subscriber_changes
    GROUP BY customerid
    HAVING last(op ORDER BY changed_at, change_id) = 'delete'
), all_rows AS (
    SELECT 'subscribers' AS table_name, customerid FROM subscribers
    UNION ALL SELECT 'subscriber_months', customerid FROM subscriber_months
    UNION ALL SELECT 'subscriber_changes', customerid FROM subscriber_changes
)
SELECT
    table_name,
    count(all_rows.table_name) AS rows_before,
    count(is_erased) AS rows_erased,
    rows_before - rows_erased AS rows_after,
    count(DISTINCT erased.customerid) AS customers_erased
FROM (SELECT unnest(['subscribers', 'subscriber_months', 'subscriber_changes']) AS table_name)
LEFT JOIN all_rows USING (table_name)
LEFT JOIN erased USING (customerid)
GROUP BY table_name
