WITH batches AS (
    SELECT list(DISTINCT CAST(date_trunc('month', captured_at) AS DATE)) FROM subscriber_changes
), deciding AS (
    FROM (SELECT *, unnest((FROM batches)) AS batch_month FROM ${customer_changes})
    WHERE captured_at < batch_month + INTERVAL 1 MONTH
    QUALIFY nth = max(nth) OVER (PARTITION BY batch_month, customer_id)
), customers AS (
    FROM (SELECT *, unnest((FROM batches)) AS batch_month FROM ${dim_customers})
    ANTI JOIN deciding USING (batch_month, customer_id)
    UNION ALL BY NAME
    FROM deciding WHERE op <> 'delete'
)
FROM ${segment_reports}
