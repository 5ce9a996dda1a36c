-- Every change with an id, once, with the dimension's columns and its place in its customer's history.
WITH accounts AS (SELECT DISTINCT * FROM subscriber_changes WHERE customerid IS NOT NULL)
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS nth
FROM ${derived_accounts}
