"""Customer history as a slowly changing dimension (SCD Type 2), built from the monthly extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.history.monthly import (
    LOAD_ORDER,
    SNAPSHOT_MONTH,
    ExtractCheckpoint,
    filter_by_months,
    build_monthly_customers,
)
from tenura.operators.ranking import latest_per_key
from tenura.storage.scratch import materialize, releasing_intermediates
from tenura.storage.settings import pin_thresholds
from tenura.storage.tables import UpsertTable

TRACKED_COLUMNS = (
    "contract_type",
    "payment_method",
    "internet_service_type",
    "monthly_charges",
    "churn_risk_label",
    "has_churned",
)


class CustomerHistory:
    """One row per version: a run of consecutive months in which a customer is present with the same tracked values.

    `valid_to` is exclusive, and null for versions that extend to the latest merged month. Each month's tracked
    values are also stored, so that a late-arriving row can correct the versions from its month onward.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tracked_columns: Sequence[str] = TRACKED_COLUMNS,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    ):
        self.path = path
        self.tracked = tracked_columns
        self.thresholds = thresholds
        self._months = UpsertTable(
            spark, f"{path}/months", ["customer_id", SNAPSHOT_MONTH], order=LOAD_ORDER
        )
        self._versions = UpsertTable(
            spark, f"{path}/versions", ["customer_id", "version_no"]
        )
        self._ledger = ExtractCheckpoint(spark, f"{path}/extracts_seen")

    @releasing_intermediates()
    def merge(self, extracts: DataFrame) -> None:
        """Merge the months that are new or have new rows, opening, closing or correcting versions as needed.

        Pass either all extracts or only the new rows, in any order. After an interruption, retry with the same input.
        """
        pin_thresholds(extracts.sparkSession, self.path, self.thresholds)
        pending = self._ledger.pending(extracts)
        if not pending and self._versions.exists():
            return
        incoming = build_monthly_customers(
            filter_by_months(extracts, pending),
            self.thresholds,
            keep=["loaded_at"],
            wide=True,
        )
        self._months.merge(
            incoming.select("customer_id", SNAPSHOT_MONTH, *LOAD_ORDER, *self.tracked)
        )
        self._rework_from(min(pending, default=None))
        self._ledger.record(pending)

    def read(self) -> DataFrame:
        return self._versions.read()

    def _rework_from(self, start_month: date | None) -> None:
        needs_rebuild = F.col(SNAPSHOT_MONTH) >= F.lit(start_month)
        month_end = F.add_months(SNAPSHOT_MONTH, 1)
        end_dates = self._months.read_all_versions().agg(
            F.max(F.when(~needs_rebuild, month_end)), F.max(month_end)
        )
        unchanged_end, history_end = end_dates.first()
        validity_exprs = (
            f"{SNAPSHOT_MONTH} AS valid_from",
            f"add_months({SNAPSHOT_MONTH}, 1) AS valid_to",
        )
        snapshots = self._months.read().filter(needs_rebuild)
        intervals = snapshots.selectExpr(
            "customer_id", "int(NULL) AS version_no", *validity_exprs, *self.tracked
        )
        if not self._versions.exists():
            self._versions.merge(self._joined_up(intervals, history_end))
            return

        # Truncate each customer's last prior version to exclude the rebuilt months; merging may then extend it again.
        stored = self.read()
        starts_earlier = F.col("valid_from") < start_month
        prior_versions = latest_per_key(
            stored.filter(starts_earlier), ["customer_id"], ["version_no"]
        )
        affected = materialize(
            stored.filter(~starts_earlier).unionByName(prior_versions),
            "reopened-versions",
        )
        truncated = affected.filter(starts_earlier).withColumn(
            "valid_to", F.least("valid_to", F.lit(unchanged_end))
        )
        rebuilt = materialize(
            self._joined_up(intervals.unionByName(truncated), history_end),
            "reworked-versions",
        )
        self._versions.merge(
            rebuilt.subtract(affected),
            withdrawn=affected.join(rebuilt, self._versions.keys, "left_anti"),
        )

    def _joined_up(self, intervals: DataFrame, history_end: date | None) -> DataFrame:
        """Merge adjacent intervals with equal tracked values. A customer has at most one interval per month."""
        window = Window.partitionBy("customer_id").orderBy("valid_from")
        values = F.struct(*self.tracked)
        previous_end = F.lag("valid_to").over(window)
        extends_previous = previous_end.eqNullSafe(
            F.col("valid_from")
        ) & values.eqNullSafe(F.lag(values).over(window))
        max_valid_to = F.max("valid_to").over(Window.partitionBy("customer_id"))
        flagged = intervals.withColumns(
            {
                "_opens": ~extends_previous,
                "_previous_end": previous_end,
                "_own_end": max_valid_to,
            }
        )

        version_end = F.coalesce(F.lead("_previous_end").over(window), "_own_end")
        version_no = (
            F.coalesce(F.first("version_no").over(window), F.lit(1))
            + F.row_number().over(window)
            - 1
        )
        valid_to = F.when(version_end < F.lit(history_end), version_end).alias(
            "valid_to"
        )
        return flagged.filter("_opens").select(
            "customer_id",
            version_no.alias("version_no"),
            "valid_from",
            valid_to,
            *self.tracked,
        )
