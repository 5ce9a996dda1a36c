WITH dimension AS ${dim_customers}, counts AS (
    SELECT 'dim_customers' AS model_name, MAP {
        'customer_sk:unique': count(DISTINCT customer_sk) FILTER (same_key > 1),
        'customer_sk:not_null': count(*) - count(customer_sk),
        'customer_id:unique': count(DISTINCT customer_id) FILTER (same_id > 1),
        'customer_id:not_null': count(*) - count(customer_id),
        'churn_risk_label:not_null': count(*) - count(churn_risk_label),
        'churn_risk_label:accepted_values': count(DISTINCT churn_risk_label)
            FILTER (churn_risk_label NOT IN ('low', 'medium', 'high', 'critical')),
        'total_services_subscribed:not_null': count(*) - count(total_services_subscribed),
        'total_services_subscribed:accepted_range': count(*) FILTER (total_services_subscribed NOT BETWEEN 0 AND 9),
        'has_churned:not_null': count(*) - count(has_churned)
    } AS failures
    FROM (
        SELECT
            *,
            count(*) OVER (PARTITION BY customer_sk) AS same_key,
            count(*) OVER (PARTITION BY customer_id) AS same_id
        FROM dimension
    )
    UNION ALL
    SELECT 'fct_churn_events', MAP {
        'churn_event_sk:unique': count(DISTINCT churn_event_sk) FILTER (same_key > 1),
        'churn_event_sk:not_null': count(*) - count(churn_event_sk),
        'customer_id:unique': count(DISTINCT customer_id) FILTER (same_id > 1),
        'customer_id:not_null': count(*) - count(customer_id),
        'customer_id:relationships': count(customer_id) FILTER (NOT has_parent),
        'lifetime_revenue:not_null': count(*) - count(lifetime_revenue),
        'lifetime_revenue:accepted_range': count(*) FILTER (lifetime_revenue < 0),
        'monthly_revenue_lost:not_null': count(*) - count(monthly_revenue_lost),
        'monthly_revenue_lost:accepted_range': count(*) FILTER (monthly_revenue_lost < 0)
    }
    FROM (
        SELECT
            *,
            count(*) OVER (PARTITION BY churn_event_sk) AS same_key,
            count(*) OVER (PARTITION BY customer_id) AS same_id,
            EXISTS (FROM dimension WHERE dimension.customer_id = fact.customer_id) AS has_parent
        FROM ${fct_churn_events} AS fact
    )
    UNION ALL
    SELECT 'agg_service_adoption', MAP {
        'service_name:unique': count(DISTINCT service_name) FILTER (same_key > 1),
        'service_name:not_null': count(*) - count(service_name),
        'adoption_rate_pct:accepted_range': count(*) FILTER (adoption_rate_pct NOT BETWEEN 0 AND 100)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY service_name) AS same_key FROM ${agg_service_adoption})
    UNION ALL
    SELECT 'agg_churn_by_segment', MAP {
        'segment_sk:unique': count(DISTINCT segment_sk) FILTER (same_key > 1),
        'segment_sk:not_null': count(*) - count(segment_sk),
        'churn_rate_pct:not_null': count(*) - count(churn_rate_pct),
        'churn_rate_pct:accepted_range': count(*) FILTER (churn_rate_pct NOT BETWEEN 0 AND 100),
        'retention_rate_pct:not_null': count(*) - count(retention_rate_pct),
        'retention_rate_pct:accepted_range': count(*) FILTER (retention_rate_pct NOT BETWEEN 0 AND 100)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY segment_sk) AS same_key FROM ${agg_churn_by_segment})
)
FROM ${check_results}
