"""Entry points for the history jobs. Each reads a data directory and writes its tables to a scratch directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.history.erasure import publish_purged_copies
from tenura.history.live_dimension import LiveDimension
from tenura.history.live_segments import LiveSegmentReport
from tenura.history.monthly import MonthlyDimension
from tenura.history.plan_periods import (
    PLAN_COLUMNS,
    build_plan_periods,
    get_plans_as_of,
)
from tenura.history.versions import CustomerHistory
from tenura.plans.customers import DIMENSION_COLUMNS
from tenura.plans.inputs import read_customers
from tenura.sources.parquet import read_table
from tenura.sources.schemas import CHANGE_FEED, MONTHLY_EXTRACTS, SUBSCRIBERS
from tenura.storage.scratch import scratch_folder
from tenura.storage.tables import AppendTable
from tenura.storage.warehouse import Model, Warehouse


def merge_changes_into_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the stored dimension and return the result."""
    path = scratch_folder(spark, "live-dimension")
    dimension = LiveDimension(
        spark, f"{path}/customers", without_id=AppendTable(spark, f"{path}/without_id")
    )
    dimension.start_from(read_customers(spark, data_dir))
    dimension.apply(read_table(spark, data_dir, CHANGE_FEED))
    return dimension.customers().selectExpr(
        *DIMENSION_COLUMNS, "change_id AS last_change_id"
    )


def refresh_segments_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the segment report from the change feed and return its snapshot for each month."""
    report = LiveSegmentReport(spark, scratch_folder(spark, "live-segments"))
    report.start_from(read_customers(spark, data_dir))
    report.catch_up(read_table(spark, data_dir, CHANGE_FEED))
    return report.read()


def monthly_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the dimension for every monthly extract, with corrections replacing the original rows."""
    dimension = MonthlyDimension(spark, scratch_folder(spark, "monthly-dimension"))
    dimension.backfill(read_table(spark, data_dir, MONTHLY_EXTRACTS))
    return dimension.customers.read()


def customer_history_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history from the monthly extracts and return each customer version with its validity period."""
    history = CustomerHistory(spark, scratch_folder(spark, "customer-history"))
    history.merge(read_table(spark, data_dir, MONTHLY_EXTRACTS))
    return history.read()


def plan_history_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the plan periods derived from the change feed, for point-in-time lookups."""
    periods = build_plan_periods(read_table(spark, data_dir, CHANGE_FEED))
    return Warehouse.sandbox(spark).publish_table(
        Model("plan_periods", "marts"), periods
    )


def plans_at_instant(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2025, 10, 1, 12, tzinfo=UTC),
) -> DataFrame:
    """Look up each customer's plan as of `instant` in the published plan periods."""
    plans = get_plans_as_of(plan_history_from_changes(spark, data_dir), F.lit(instant))
    return plans.select(
        "customer_id", "change_id", "valid_from", "valid_to", *PLAN_COLUMNS
    )


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three account tables without the customers erased at the source, and return the erasure counts."""
    tables = {
        table.name: read_table(spark, data_dir, table)
        for table in (SUBSCRIBERS, MONTHLY_EXTRACTS, CHANGE_FEED)
    }
    return publish_purged_copies(
        Warehouse.sandbox(spark), tables, tables[CHANGE_FEED.name]
    )
