SELECT 'subscriber_months' AS origin, * EXCLUDE (row_id, loaded_at) FROM subscriber_months
UNION ALL BY NAME
SELECT 'subscribers' AS origin, * FROM subscribers
