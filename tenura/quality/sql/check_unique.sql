SELECT customerid AS customer_id, count(*) AS n_records, count(DISTINCT subscribers) AS n_versions
FROM subscribers
WHERE customerid IS NOT NULL
GROUP BY customerid
HAVING count(*) > 1
