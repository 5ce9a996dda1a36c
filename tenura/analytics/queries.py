"""Entry points that run each analysis on a data directory. Table outputs are published to a sandbox warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tenura.analytics import (
    campaigns,
    plan_changes,
    retention,
    revenue,
    risk,
    segments,
    services,
    sketches,
)
from tenura.analytics.billing import find_billing_discrepancies
from tenura.analytics.feature_table import build_monthly_features
from tenura.analytics.pricing import peer_price_gaps
from tenura.analytics.trials import offer_lift, trial_participants
from tenura.analytics.uncertainty import churned_share_intervals
from tenura.history.inputs import read_monthly_customers
from tenura.plans.customers import churn_events
from tenura.plans.inputs import read_customers
from tenura.sources.parquet import read_table
from tenura.sources.schemas import CAMPAIGN_OUTCOMES, CHANGE_FEED, RISK_SCENARIOS
from tenura.storage.warehouse import Model, Warehouse


def _publish(name: str, rows: DataFrame) -> DataFrame:
    return Warehouse.sandbox(rows.sparkSession).publish_table(
        Model(name, "marts"), rows
    )


def segment_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly churn rate trend for each segment."""
    return segments.churn_trend(read_monthly_customers(spark, data_dir))


def churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the churn cube over the six report dimensions for drill-down dashboards."""
    return _publish("churn_cube", segments.churn_cube(read_customers(spark, data_dir)))


def churn_association_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each of twelve customer attributes is associated with churn."""
    return segments.association_with_churn(read_customers(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sign-up cohort's customers and revenue across the monthly snapshots."""
    return retention.cohort_retention(read_monthly_customers(spark, data_dir))


def tenure_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who reach each tenure stage and those who churn in it, per contract type."""
    return retention.tenure_funnel(read_customers(spark, data_dir))


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival probability after each month of tenure, per contract type."""
    return retention.survival_curves(read_customers(spark, data_dir))


def expected_remaining_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue from each active customer over the next two years."""
    return retention.expected_remaining_revenue(read_customers(spark, data_dir))


def churn_after_plan_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 60-day churn rate after each type of plan change."""
    return plan_changes.churn_after_plan_changes(
        read_table(spark, data_dir, CHANGE_FEED)
    )


def win_back_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60-day win-backs and recovered revenue per contract type from the change feed."""
    return plan_changes.win_back_rates(
        read_customers(spark, data_dir), read_table(spark, data_dir, CHANGE_FEED)
    )


def service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all service combinations with at least 1% support, along with their lift and churn rate."""
    return services.frequent_bundles(read_customers(spark, data_dir))


def service_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn with and without each service, controlling for contract type and tenure."""
    return services.adjusted_service_effect(read_customers(spark, data_dir))


def next_service_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an add-on for each active internet customer based on similar customers' subscriptions."""
    return services.next_service_offers(read_customers(spark, data_dir))


def revenue_impact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue lost to churn by contract type, tenure stage and risk label, with subtotals."""
    return revenue.revenue_lost_rollup(churn_events(read_customers(spark, data_dir)))


def mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's change in MRR by movement type."""
    return revenue.mrr_bridge(read_monthly_customers(spark, data_dir))


def revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross and net revenue retention per month and contract type."""
    return revenue.revenue_retention(read_monthly_customers(spark, data_dir))


def contract_renewals_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total and at-risk customers and revenue due for renewal in each upcoming month."""
    return revenue.renewal_calendar(read_customers(spark, data_dir))


def daily_active_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day active customers, MRR and MRR at risk."""
    return revenue.daily_active_mrr(
        read_customers(spark, data_dir), read_table(spark, data_dir, CHANGE_FEED)
    )


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer decile's share of total lifetime revenue."""
    return revenue.revenue_deciles(read_customers(spark, data_dir))


def peer_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active customer's charge with the median for the same services and contract type."""
    return peer_price_gaps(read_customers(spark, data_dir))


def risk_threshold_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how risk labels and revenue would shift under each analyst-defined pair of thresholds."""
    return risk.evaluate_threshold_scenarios(
        read_customers(spark, data_dir), read_table(spark, data_dir, RISK_SCENARIOS)
    )


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the risk score against next month's churn: precision, recall and false positives per threshold."""
    return risk.backtest_risk_score(read_monthly_customers(spark, data_dir))


def risk_label_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transitions of customers and revenue between risk labels, including exits."""
    return risk.label_migration(read_monthly_customers(spark, data_dir))


def retention_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 100 customers per contract type for the retention team to call."""
    return _publish(
        "retention_call_list",
        campaigns.build_call_list(read_customers(spark, data_dir)),
    )


def campaign_control_sample(
    spark: SparkSession, data_dir: str, campaign: str = "retention1"
) -> DataFrame:
    """Publish a campaign's control group: a reproducible, stratified 10% sample of at-risk customers."""
    return _publish(
        "campaign_control_group",
        campaigns.sample_control_group(read_customers(spark, data_dir), campaign),
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of monthly charges per month and contract type."""
    return sketches.charge_quantiles(read_monthly_customers(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sketches and use them to estimate daily, 30-day and cumulative distinct changed customers."""
    daily_sketches = sketches.daily_customer_sketches(
        read_table(spark, data_dir, CHANGE_FEED)
    )
    return sketches.changed_customers_by_day(
        _publish("daily_customer_sketches", daily_sketches)
    )


def heavy_hitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts in the change feed, with estimated row counts."""
    return sketches.heavy_hitters(read_table(spark, data_dir, CHANGE_FEED))


def revenue_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the share of revenue lost, per contract type and risk label."""
    return churned_share_intervals(read_customers(spark, data_dir))


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each offer's churn reduction against its control group in the randomised trial, by risk label."""
    return offer_lift(
        trial_participants(read_table(spark, data_dir, CAMPAIGN_OUTCOMES))
    )


def reconcile_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose change in billed total does not match their monthly charge."""
    return find_billing_discrepancies(read_monthly_customers(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish point-in-time features and churn labels for every active customer at each month start."""
    return _publish(
        "churn_features",
        build_monthly_features(read_table(spark, data_dir, CHANGE_FEED)),
    )
