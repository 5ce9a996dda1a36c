"""Quality gate that validates each monthly extract before publishing and blocks those that fail."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenura.functions.numeric import percentage
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.history.monthly import (
    SNAPSHOT_MONTH,
    ExtractCheckpoint,
    filter_by_months,
    build_monthly_customers,
)
from tenura.plans.customers import churn_events
from tenura.quality.checks import Check, fails_any
from tenura.quality.suites import STAGED_CHECKS
from tenura.storage.settings import pin_thresholds
from tenura.storage.tables import PartitionedTable, UpsertTable


class MonthlyGate:
    """Write-audit-publish gate for the monthly marts, backed by a decision log.

    Each run writes the new months, validates the written data, and commits its decisions last. Readers only see
    months approved in the log, so a month's dimension and fact tables are published together, atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_failing_pct: Decimal | int = 10,
        checks: Sequence[Check] = STAGED_CHECKS,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    ):
        self.path = path
        self.thresholds = thresholds
        self.allowed_failing_pct = allowed_failing_pct
        self._is_failing = F.expr(fails_any(checks))
        self._candidates = PartitionedTable(spark, f"{path}/dimension", SNAPSHOT_MONTH)
        self._facts = PartitionedTable(spark, f"{path}/churn_fact", SNAPSHOT_MONTH)
        self._failures = PartitionedTable(spark, f"{path}/held_rows", SNAPSHOT_MONTH)
        self._log = UpsertTable(spark, f"{path}/decisions", [SNAPSHOT_MONTH])
        self._ledger = ExtractCheckpoint(spark, f"{path}/extracts_seen")

    def run(self, extracts_df: DataFrame) -> None:
        """Publish or block each month that is new, partially processed, or corrected since its last decision."""
        pin_thresholds(extracts_df.sparkSession, self.path, self.thresholds)
        pending_months = self._ledger.pending(extracts_df)
        if not pending_months and self._log.exists():
            return
        batch_id = self._candidates.next_batch()
        incoming_df = build_monthly_customers(
            filter_by_months(extracts_df, pending_months), self.thresholds, wide=True
        )
        self._candidates.replace_partitions(incoming_df, batch_id)
        candidates_df = self._candidates.read().filter(
            F.col(SNAPSHOT_MONTH).isin(list(pending_months))
        )

        counts_df = candidates_df.groupBy(SNAPSHOT_MONTH).agg(
            F.count("*").alias("total_rows"),
            F.count_if(self._is_failing).alias("failing_rows"),
        )
        is_within_tolerance = F.col("failing_rows") * 100 <= F.col(
            "total_rows"
        ) * F.lit(self.allowed_failing_pct)
        decisions = counts_df.withColumn("published", is_within_tolerance).toArrow()
        is_blocked = F.col(SNAPSHOT_MONTH).isin(
            [
                row[SNAPSHOT_MONTH]
                for row in decisions.to_pylist()
                if not row["published"]
            ]
        )

        self._facts.replace_partitions(
            churn_events(candidates_df.filter(~is_blocked), keep=[SNAPSHOT_MONTH]),
            batch_id,
        )
        self._failures.replace_partitions(
            candidates_df.filter(is_blocked & self._is_failing), batch_id
        )
        decisions_df = extracts_df.sparkSession.createDataFrame(decisions).withColumn(
            "batch", F.lit(batch_id)
        )
        self._log.merge(decisions_df, batch_id)
        self._ledger.record(pending_months)

    def decisions(self) -> DataFrame:
        """Return each month's failure metrics, publish status, and the latest published month as of that month."""
        last_published = F.max(F.when(F.col("published"), F.col(SNAPSHOT_MONTH))).over(
            Window.orderBy(SNAPSHOT_MONTH)
        )
        return self._log.read().select(
            SNAPSHOT_MONTH,
            "total_rows",
            "failing_rows",
            percentage("failing_rows", "total_rows").alias("failing_pct"),
            "published",
            last_published.alias("served_month"),
        )

    def dimension(self) -> DataFrame:
        """Return the customer dimension for all published months."""
        return self._as_decided(self._candidates, published=True)

    def churn_fact(self) -> DataFrame:
        """Return the churn fact table for all published months."""
        return self._as_decided(self._facts, published=True)

    def held_rows(self) -> DataFrame:
        """Return the failing rows of blocked months."""
        return self._as_decided(self._failures, published=False)

    def served_month(self) -> date | None:
        """Return the latest published month, which is the one dashboards should show."""
        return (
            self._log.read().filter("published").agg(F.max(SNAPSHOT_MONTH)).first()[0]
        )

    def _as_decided(self, table: PartitionedTable, published: bool) -> DataFrame:
        """Read each month from the batch recorded in the decision log. Collects one row per month to the driver."""
        month_batches = (
            self._log.read()
            .filter(F.col("published") == published)
            .select(SNAPSHOT_MONTH, "batch")
            .collect()
        )
        return table.read_as_written(dict(month_batches))
