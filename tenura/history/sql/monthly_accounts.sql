-- The raw row that wins for each month and id.
SELECT * EXCLUDE (loaded_at), count(*) OVER (PARTITION BY snapshot_month, customerid) AS n_records
FROM (SELECT * REPLACE (CAST(date_trunc('month', snapshot_month) AS DATE) AS snapshot_month) FROM subscriber_months)
WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_month, customerid ORDER BY loaded_at DESC, row_id DESC) = 1
