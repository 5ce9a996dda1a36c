WITH models (model_name, layer, stored_as, row_count, column_count) AS (
    VALUES
        ('stg_customers', 'staging', 'view', (SELECT count(*) FROM subscribers), 23),
        ('int_customers_enriched', 'intermediate', 'view', (SELECT count(*) FROM subscribers), 33),
        ('dim_customers', 'marts', 'table', (SELECT count(*) FROM subscribers), 36),
        ('fct_churn_events', 'marts', 'table', (SELECT count(*) FROM ${fct_churn_events}), 22),
        ('agg_churn_by_segment', 'marts', 'table', (SELECT count(*) FROM ${agg_churn_by_segment}), 12),
        ('agg_revenue_summary', 'marts', 'table', 1, 16),
        ('agg_service_adoption', 'marts', 'table', (SELECT count(*) FROM ${agg_service_adoption}), 10)
)
SELECT 'dev' AS target_name, 'analytics_' || layer AS schema_name, * EXCLUDE (layer) FROM models
UNION ALL
SELECT 'prod', layer, * EXCLUDE (layer) FROM models
