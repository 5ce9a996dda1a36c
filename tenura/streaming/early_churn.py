"""Match sign-ups to churn events within the trial period, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.dates import shift_timestamp
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.history.changes import CHANGE_ORDER, IS_DELETE, IS_INSERT, customer_timeline
from tenura.operators.timelines import MIN_CHUNK_ROWS, with_next_event_time
from tenura.plans.customers import derive_customers
from tenura.storage.tables import SnapshotTable, UpsertTable
from tenura.streaming.job import ChangeLog, StreamJob, get_affected_rows

_SIGN_UP_COLUMNS = ("change_id", "customer_id", "contract_type", "churn_risk_score")


class EarlyChurn(StreamJob):
    """Tracks each sign-up's outcome: 'churned' within the trial period, 'stayed' through it, or still 'open'.

    Only sign-ups and churned changes are logged. Trial expiry is evaluated at read time against the feed's
    maximum event time, so advancing event time does not rewrite any sign-ups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
        period: timedelta = timedelta(days=90),
        chunk_rows: int = MIN_CHUNK_ROWS,
    ):
        super().__init__(spark, path, thresholds)
        self.period = period
        self.chunk_rows = chunk_rows
        self._log = ChangeLog(spark, f"{path}/changes")
        self._sign_ups = UpsertTable(spark, f"{path}/sign_ups", ["change_id"])
        self._clock = SnapshotTable(spark, f"{path}/clock")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upserts = batch_df.filter(f"customerid IS NOT NULL AND NOT {IS_DELETE}")
        states = derive_customers(upserts, self.thresholds, keep=["op", *CHANGE_ORDER])
        events = states.filter(f"{IS_INSERT} OR has_churned").select(
            *_SIGN_UP_COLUMNS, "changed_at", "op", "has_churned"
        )
        affected_events = new_events = self._log.add(events, batch_id)
        event_times = batch_df.select("changed_at")
        if self._clock.exists(before=batch_id):
            affected_events = get_affected_rows(
                new_events, self._log.read(), "changed_at", self.period
            )
            event_times = event_times.unionByName(self._clock.read(before=batch_id))

        timeline = customer_timeline(affected_events, self.chunk_rows)
        matched = with_next_event_time(
            affected_events, timeline, F.col("has_churned"), "left_at"
        ).filter(IS_INSERT)
        churned_at = F.when(
            F.col("left_at") <= shift_timestamp("changed_at", self.period),
            F.col("left_at"),
        )
        sign_ups = matched.select(
            *_SIGN_UP_COLUMNS,
            F.col("changed_at").alias("joined_at"),
            churned_at.alias("churned_at"),
        )
        self._sign_ups.merge(sign_ups, batch_id)
        self._clock.replace(
            event_times.agg(F.max("changed_at").alias("changed_at")), batch_id
        )

    def read(self) -> DataFrame:
        trial_ended = (
            shift_timestamp("joined_at", self.period) <= self._clock.read().scalar()
        )
        outcome = (
            F.when(F.col("churned_at").isNotNull(), "churned")
            .when(trial_ended, "stayed")
            .otherwise("open")
        )
        return self._sign_ups.read().withColumn("outcome", outcome)
