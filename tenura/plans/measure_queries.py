"""Queries that compute individual report sections directly from the subscriber table, without publishing."""

from pyspark.sql import DataFrame, SparkSession

from tenura.plans import reports
from tenura.plans.inputs import read_customers


def _segment_report(spark: SparkSession, data_dir: str, *dimensions: str) -> DataFrame:
    return reports.segment_report(
        read_customers(spark, data_dir), dimensions or reports.SEGMENT_DIMENSIONS
    )


def _select_revenue_measures(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    return reports.revenue_summary(read_customers(spark, data_dir)).select(*measures)


def _select_service_measures(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    return reports.service_adoption(read_customers(spark, data_dir)).select(
        "service_name", *measures
    )


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn metrics and averages by contract type."""
    return _segment_report(spark, data_dir, "contract_type")


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn metrics and averages by tenure segment."""
    return _segment_report(spark, data_dir, "tenure_segment")


def churn_by_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn metrics and averages by internet service type, using 'none' for customers without internet."""
    return _segment_report(spark, data_dir, "internet_service_type")


def churn_by_charges_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn metrics and averages by price tier."""
    return _segment_report(spark, data_dir, "monthly_charges_tier")


def churn_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn metrics and averages by payment method."""
    return _segment_report(spark, data_dir, "payment_method")


def churn_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn metrics and averages by risk label."""
    return _segment_report(spark, data_dir, "churn_risk_label")


def segment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained customer count and retention rate for each segment."""
    return _segment_report(spark, data_dir).select(
        *reports.SEGMENT_KEYS, "retained_customers", "retention_rate_pct"
    )


def sort_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment report sorted by dimension, then by churn rate descending."""
    return reports.order_segments(_segment_report(spark, data_dir))


def overall_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, churned and active customer counts and the overall churn rate."""
    return _select_revenue_measures(
        spark,
        data_dir,
        "total_customers",
        "total_churned",
        "total_active",
        "overall_churn_rate_pct",
    )


def mrr_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly recurring revenue (MRR) for all, active and churned customers."""
    return _select_revenue_measures(
        spark, data_dir, "gross_mrr", "active_mrr", "churned_mrr"
    )


def mrr_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MRR of active customers at high or critical risk, and its percentage of active MRR."""
    return _select_revenue_measures(spark, data_dir, "mrr_at_risk", "pct_mrr_at_risk")


def ltv_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average lifetime value of all, churned and active customers."""
    return _select_revenue_measures(
        spark, data_dir, "avg_ltv", "avg_churned_ltv", "avg_active_ltv"
    )


def tenure_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average tenure of all customers and of churned customers."""
    return _select_revenue_measures(
        spark, data_dir, "avg_tenure_months", "avg_churned_tenure_months"
    )


def monthly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the monthly churn rate as the overall churn rate divided by average tenure."""
    return _select_revenue_measures(spark, data_dir, "approx_monthly_churn_rate_pct")


def service_adoption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber count and adoption rate for each service."""
    return _select_service_measures(
        spark,
        data_dir,
        "total_customers",
        "customers_with_service",
        "adoption_rate_pct",
    )


def service_churn_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rates of customers with and without each service, and their difference."""
    rate_columns = ("churn_rate_with_service_pct", "churn_rate_without_service_pct")
    return _select_service_measures(
        spark, data_dir, *rate_columns, "churn_rate_delta_pct"
    )


def service_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average monthly charges of customers with and without each service."""
    return _select_service_measures(
        spark,
        data_dir,
        "avg_monthly_charges_with_service",
        "avg_monthly_charges_without_service",
    )


def sort_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service adoption report sorted by churn rate delta ascending."""
    return reports.order_services(
        reports.service_adoption(read_customers(spark, data_dir))
    )
