"""Sessionize account changes to detect service calls with multiple edits and runaway sync jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenura.functions.dates import shift_timestamp, time_bucket
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.history.changes import CHANGE_ORDER
from tenura.storage.tables import UpsertTable
from tenura.streaming.job import ChangeLog, StreamJob, get_affected_rows


def _aggregate_spans(spans_df: DataFrame, group_key: Column) -> DataFrame:
    aggregated_df = spans_df.groupBy("customer_id", group_key.alias("_group")).agg(
        F.min(F.struct("started_at", "first_change_id")).alias("first"),
        F.max(F.struct("ended_at", "last_change_id")).alias("last"),
        F.sum("n_changes").alias("n_changes"),
    )
    return aggregated_df.select(
        "customer_id",
        "first.started_at",
        "last.ended_at",
        "first.first_change_id",
        "last.last_change_id",
        "n_changes",
    )


def merge_into_sessions(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's change spans into sessions when they are at most `gap` apart.

    Spans that start in the same `gap`-sized time bucket always share a session. Pre-aggregating them before the
    shuffle limits the window input to one row per bucket for each account, even for hot keys.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = (
        _aggregate_spans(spans_df, time_bucket("started_at", gap))
        .withColumn(
            "_after_gap", F.col("started_at") > shift_timestamp(previous_max_end, gap)
        )
        .withColumn("_session", F.count_if("_after_gap").over(customer_window))
    )
    return _aggregate_spans(sessionized_df, F.col("_session"))


class EditSessions(StreamJob):
    """Report sessions of two or more changes. Single changes are also stored, since late data may extend them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, path, thresholds)
        self.gap = gap
        self._log = ChangeLog(spark, f"{path}/changes")
        self._sessions = UpsertTable(
            spark, f"{path}/sessions", ["customer_id", "started_at"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("customerid IS NOT NULL").selectExpr(
            "customerid AS customer_id", *CHANGE_ORDER
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_changes_df = self._log.add(batch_df, batch_id)
        spans_df = new_changes_df.selectExpr(
            "customer_id",
            "changed_at AS started_at",
            "changed_at AS ended_at",
            "change_id AS first_change_id",
            "change_id AS last_change_id",
            "1L AS n_changes",
        )
        affected_df = None
        if self._sessions.exists(before=batch_id):
            affected_df = get_affected_rows(
                new_changes_df,
                self._sessions.read(before=batch_id),
                "ended_at",
                self.gap,
            )
            spans_df = spans_df.unionByName(affected_df)
        self._sessions.merge(
            merge_into_sessions(spans_df, self.gap), batch_id, withdrawn=affected_df
        )

    def read(self) -> DataFrame:
        return self._sessions.read().filter("n_changes > 1")
