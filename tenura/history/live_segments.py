"""The segment report, updated incrementally from monthly batches of the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.dates import (
    add_months,
    month_number,
    month_start,
    utc_date,
    utc_midnight,
)
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.history.live_dimension import INITIAL_BATCH_ID, LiveDimension
from tenura.plans import reports
from tenura.storage.scratch import releasing_intermediates
from tenura.storage.tables import SnapshotTable

BATCH_MONTH = "batch_month"
# At or above this ratio of changes to stored rows, rewriting the customer table is cheaper than computing deltas.
REWRITE_THRESHOLD = 0.25

_ATTRIBUTES = (
    *reports.SEGMENT_DIMENSIONS,
    *reports.SEGMENT_MEASURES.values(),
    "has_churned",
)


class LiveSegmentReport:
    """A snapshot of the segment report after each batch, where a batch is the changes captured in one UTC month.

    Each snapshot is stored as additive totals: the previous batch's totals, minus retracted rows, plus added rows.
    A large batch instead rewrites the customer table and recomputes the totals from it. Both strategies give the
    same result as a full rebuild, and completed batches are never reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    ):
        self._customers = LiveDimension(
            spark, f"{path}/customers", _ATTRIBUTES, thresholds
        )
        self._totals = SnapshotTable(spark, f"{path}/totals")

    def start_from(self, dimension: DataFrame) -> None:
        """Initialize the report from the customer snapshot that precedes the feed, unless already initialized."""
        self._customers.start_from(dimension)
        if not self._totals.exists():
            self._totals.replace(
                _mark_as_latest(
                    reports.segment_totals(self._customers.customers()), None
                ),
                INITIAL_BATCH_ID,
            )

    def catch_up(self, changes: DataFrame) -> list[date]:
        """Process the open month and all later months, committing each separately, and return those months.

        The latest month stays open until a later one is seen, so the feed can be split at any point in capture
        order. Pass either the full feed or only the new changes on each call.
        """
        captured_at, months = F.col("captured_at"), set()
        if (last_batch := self._customers.table.next_batch() - 1) > INITIAL_BATCH_ID:
            months.add(month_start(last_batch))
            changes = changes.filter(
                captured_at >= utc_midnight(month_start(last_batch))
            )
        pending_months = changes.select(
            F.trunc(utc_date(captured_at), "month")
        ).distinct()
        months.update(month for (month,) in pending_months.collect())
        for month in sorted(months):
            start = utc_midnight(month)
            end = utc_midnight(add_months(month, 1))
            self._take_in(
                changes.filter((captured_at >= start) & (captured_at < end)), month
            )
        return sorted(months)

    def read(self) -> DataFrame:
        """Return the report as of the end of each `batch_month`. The latest month may be incomplete."""
        totals = self._totals.read().filter(F.col(BATCH_MONTH).isNotNull())
        return reports.segment_report_from_totals(totals, keep=[BATCH_MONTH])

    @releasing_intermediates()
    def _take_in(self, changes: DataFrame, month: date) -> None:
        """Update the customers and totals for one month. Safe to rerun with the same or more of the month's changes."""
        batch = month_number(month)
        prior_totals = self._totals.read(before=batch)
        if (
            changes.count()
            >= REWRITE_THRESHOLD * self._customers.table.read_all_versions().count()
        ):
            self._customers.rewrite(changes, batch)
            totals = reports.segment_totals(self._customers.customers())
        else:
            self._customers.apply(changes, batch)
            base_totals = (
                prior_totals.filter("is_latest")
                .drop(BATCH_MONTH, "is_latest")
                .withColumn("sign", F.lit(1))
            )
            signed_totals = reports.segment_totals(
                self._customers.movements(batch), by=["sign"]
            ).unionByName(base_totals)
            totals = reports.sum_totals(
                signed_totals, reports.SEGMENT_KEYS, sign="sign"
            ).filter("customers > 0")
        all_months = _mark_as_latest(totals, month).unionByName(
            prior_totals.withColumn("is_latest", F.lit(False))
        )
        self._totals.replace(all_months, batch)


def _mark_as_latest(totals: DataFrame, month: date | None) -> DataFrame:
    return totals.withColumns(
        {BATCH_MONTH: F.lit(month).cast("date"), "is_latest": F.lit(True)}
    )
