"""Daily change feed metrics: volume, duplicate deliveries, late arrivals and data quality failures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.dates import to_micros, utc_date
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.history.changes import CHANGE_ORDER, IS_DELETE, IS_INSERT
from tenura.plans.customers import stage_accounts
from tenura.quality.checks import fails_any
from tenura.quality.suites import STAGED_CHECKS
from tenura.storage.tables import SnapshotTable
from tenura.streaming.job import ChangeLog, StreamJob

# Aggregate function for each daily metric, applied to per-change values and to results from earlier batches.
_METRIC_AGGREGATES = {
    "deliveries": F.sum,
    "n_changes": F.sum,
    "n_inserts": F.sum,
    "n_deletes": F.sum,
    "late_changes": F.sum,
    "max_lag_seconds": F.max,
    "failing_changes": F.sum,
}


class FeedHealth(StreamJob):
    """Aggregates feed metrics by event date. Only `deliveries` includes redelivered duplicates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
        late_after: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, path, thresholds)
        self.late_after = late_after
        self._log = ChangeLog(spark, f"{path}/changes")
        self._days = SnapshotTable(spark, f"{path}/days")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lag_micros = F.unix_micros("captured_at") - F.unix_micros("changed_at")
        change_date = utc_date("changed_at").alias("change_date")
        changes = stage_accounts(
            batch_df, keep=["op", "captured_at", *CHANGE_ORDER]
        ).select(
            "change_id",
            change_date,
            F.lit(1).alias("n_changes"),
            F.expr(f"int({IS_INSERT})").alias("n_inserts"),
            F.expr(f"int({IS_DELETE})").alias("n_deletes"),
            (lag_micros > to_micros(self.late_after)).cast("int").alias("late_changes"),
            F.unix_seconds(F.timestamp_micros(lag_micros)).alias("max_lag_seconds"),
            F.expr(f"if({IS_DELETE}, 0, int({fails_any(STAGED_CHECKS)}))").alias(
                "failing_changes"
            ),
        )
        deliveries = batch_df.select(change_date, F.lit(1).alias("deliveries"))
        metrics = (
            self._log.add(changes, batch_id)
            .drop("change_id")
            .unionByName(deliveries, allowMissingColumns=True)
        )
        if self._days.exists(before=batch_id):
            metrics = metrics.unionByName(self._days.read(before=batch_id))
        daily_df = metrics.groupBy("change_date").agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _METRIC_AGGREGATES.items())
        )
        self._days.replace(daily_df, batch_id)

    def read(self) -> DataFrame:
        return self._days.read()
