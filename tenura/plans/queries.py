"""Queries that build the core models from a data directory into a sandbox warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.functions.sql import Scalar
from tenura.operators.relations import (
    union_relations,
    union_with_origin,
    drop_null_rows,
)
from tenura.plans import build, customers, reports
from tenura.plans.inputs import read_customers, read_staged, sandbox_with_dimension
from tenura.sources.parquet import read_table, table_relation
from tenura.sources.schemas import ACCOUNT_COLUMNS, MONTHLY_EXTRACTS, SUBSCRIBERS
from tenura.storage.scratch import scratch_folder
from tenura.storage.warehouse import Model, Warehouse


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view: all raw accounts with columns renamed, cleaned and cast."""
    warehouse = Warehouse.sandbox(spark)
    build.publish_staging(warehouse, table_relation(data_dir, SUBSCRIBERS))
    return warehouse.read(build.STAGING)


def int_customers_enriched(
    spark: SparkSession, data_dir: str, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Publish the enriched view: staged customers with tenure, contract, spend, household and risk features."""
    warehouse = Warehouse.sandbox(spark)
    build.publish_views(warehouse, table_relation(data_dir, SUBSCRIBERS), thresholds)
    return warehouse.read(build.ENRICHED)


def churn_risk_scores(
    spark: SparkSession, data_dir: str, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each customer's risk score and label, with a breakdown of points per rule."""
    return customers.risk_breakdown(read_staged(spark, data_dir), thresholds)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension: surrogate key, full profile, risk label and churn status."""
    return sandbox_with_dimension(spark, data_dir).read(build.DIMENSION)


def fct_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the churn fact table: churned customers with their attributes at churn and lost revenue."""
    return build.publish_mart(sandbox_with_dimension(spark, data_dir), build.CHURN_FACT)


def agg_churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the segment report and return it sorted by churn rate descending within each of its six dimensions."""
    warehouse = sandbox_with_dimension(spark, data_dir)
    return reports.order_segments(build.publish_mart(warehouse, build.SEGMENT_REPORT))


def agg_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a single-row snapshot of customer counts, recurring revenue, risk and lifetime value."""
    return build.publish_mart(
        sandbox_with_dimension(spark, data_dir), build.REVENUE_REPORT
    )


def agg_service_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the service adoption and churn report and return it sorted by churn rate delta ascending."""
    warehouse = sandbox_with_dimension(spark, data_dir)
    return reports.order_services(build.publish_mart(warehouse, build.SERVICE_REPORT))


def filter_not_null(
    spark: SparkSession, data_dir: str, column: str = "customer_id"
) -> DataFrame:
    """Publish a table of the staged customers where `column` is not null."""
    filtered_df = drop_null_rows(read_staged(spark, data_dir), column)
    return Warehouse.sandbox(spark).publish_table(
        Model(f"customers_with_{column}", "staging"), filtered_df
    )


def filter_equals(
    spark: SparkSession,
    data_dir: str,
    column: str = "churn_risk_label",
    value: Scalar = "critical",
) -> DataFrame:
    """Publish a view of the customer dimension rows where `column` equals `value`."""
    view = Model(f"customers_by_{column}", "marts")
    return build.publish_filtered_view(
        sandbox_with_dimension(spark, data_dir), view, build.DIMENSION, column, value
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current raw accounts with all monthly extracts, tagging each row with its source table."""
    tables = {
        table.name: read_table(spark, data_dir, table)
        for table in (SUBSCRIBERS, MONTHLY_EXTRACTS)
    }
    return union_with_origin(tables).selectExpr(
        "origin", "snapshot_month", *ACCOUNT_COLUMNS
    )


def unpivot_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the nine service flags into one row per customer and service."""
    id_columns = ["customer_id", "has_churned", "monthly_charges"]
    return reports.service_rows(read_customers(spark, data_dir), id_columns)
