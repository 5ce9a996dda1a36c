-- Every statement below scores with a high charge of ${high_charge = 80} and a short tenure of ${short_tenure = 6}.
WITH figures (job_name, total, at_risk) AS (
    SELECT 'dim_customers', count(*), count_if(churn_risk_score >= 6) FROM ${dim_customers}
    UNION ALL
    SELECT 'customer_history_snapshots', count(*), count_if(churn_risk_label IN ('high', 'critical'))
    FROM ${customer_history_snapshots}
    UNION ALL
    SELECT 'stream_customer_upsert', count(*), count_if(churn_risk_score >= 6) FROM ${stream_customer_upsert}
    UNION ALL
    SELECT 'stream_churn_events', count(*), count_if(churn_risk_score >= 6) FROM ${stream_churn_events}
    UNION ALL
    SELECT 'stream_early_churn', count(*), count_if(churn_risk_score >= 6) FROM ${stream_early_churn}
    UNION ALL
    SELECT 'stream_risk_alerts', count(*), count_if(churn_risk_score >= 6) FROM ${stream_risk_alerts}
    UNION ALL
    SELECT 'monthly_publish_gate', count(*), count_if(churn_risk_score >= 6)
    FROM ${monthly_dim_customers}
    WHERE snapshot_month IN (SELECT snapshot_month FROM ${monthly_publish_gate} WHERE published)
    UNION ALL
    SELECT
        'refresh_segments_from_changes',
        sum(total_customers),
        sum(total_customers) FILTER (segment_value IN ('high', 'critical'))
    FROM ${refresh_segments_from_changes}
    WHERE segment_dimension = 'churn_risk_label'
)
SELECT job_name, CAST(coalesce(COLUMNS(['total', 'at_risk']), 0) AS decimal(22,2)) FROM figures
UNION ALL
SELECT 'stream_revenue_summary', coalesce(active_mrr, 0), coalesce(mrr_at_risk, 0) FROM ${stream_revenue_summary}
