WITH accounts AS (SELECT *, count(*) AS copies FROM subscriber_changes GROUP BY ALL),
customers AS ${cleaned_accounts}
SELECT
    changed_at::DATE AS change_date,
    CAST(sum(copies) AS BIGINT) AS deliveries,
    count(*) AS n_changes,
    count(*) FILTER (op = 'insert') AS n_inserts,
    count(*) FILTER (op = 'delete') AS n_deletes,
    count(*) FILTER (captured_at > changed_at + INTERVAL 1 HOUR) AS late_changes,
    CAST(floor(max(epoch_us(captured_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS max_lag_seconds,
    count(*) FILTER (op <> 'delete' AND len(faults) > 0) AS failing_changes
FROM ${account_faults}
GROUP BY ALL
