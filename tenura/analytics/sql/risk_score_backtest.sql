WITH monthly AS ${monthly_dim_customers}, cases AS (
    SELECT now.churn_risk_score AS score, later.has_churned AS is_positive
    FROM monthly AS now
    JOIN monthly AS later
        ON later.customer_id = now.customer_id AND later.snapshot_month = now.snapshot_month + INTERVAL 1 MONTH
    WHERE NOT now.has_churned
), totals AS (
    SELECT
        count(*) FILTER (is_positive) AS positives,
        count(*) FILTER (NOT is_positive) AS negatives,
        sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2 AS wins
    FROM (SELECT *, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank FROM cases)
)
SELECT
    CAST(cutoff AS INT) AS cutoff,
    count(score) AS flagged,
    count(*) FILTER (is_positive) AS flagged_churned,
    flagged_churned / nullif(flagged, 0) AS precision_rate,
    flagged_churned / (SELECT nullif(positives, 0) FROM totals) AS recall_rate,
    (flagged - flagged_churned) / (SELECT nullif(negatives, 0) FROM totals) AS false_alarm_rate,
    (SELECT wins / nullif(positives * negatives, 0) FROM totals) AS auc
FROM range(12) AS cutoffs (cutoff) LEFT JOIN cases ON score >= cutoff
GROUP BY cutoff
