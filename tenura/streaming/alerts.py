"""Emit one alert per customer with a low or medium baseline risk, when they first become at risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.risk import (
    DEFAULT_THRESHOLDS,
    IS_AT_RISK,
    RISK_LABELS,
    RiskThresholds,
)
from tenura.history.changes import CHANGE_ORDER, prepare_customer_changes
from tenura.history.live_dimension import INITIAL_BATCH_ID
from tenura.operators.ranking import top_per_group
from tenura.storage.scratch import materialize
from tenura.storage.tables import SnapshotTable, UpsertTable
from tenura.streaming.job import StreamJob

_ALERT_COLUMNS = ("churn_risk_score", "churn_risk_label", "monthly_charges")


class RiskAlerts(StreamJob):
    """Tracks each monitored customer's earliest at-risk change. An earlier change arriving late corrects the alert."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, path, thresholds)
        self._watched = SnapshotTable(spark, f"{path}/watched")
        self._alerts = UpsertTable(
            spark, f"{path}/alerts", ["customer_id"], order=CHANGE_ORDER, earliest=True
        )

    def start_from(self, dimension: DataFrame) -> None:
        """Initialize the watchlist with customers whose highest risk score is at most medium. Later calls are no-ops."""
        if not self._watched.exists():
            baselines = dimension.groupBy("customer_id").agg(
                F.max("churn_risk_score").alias("baseline_score")
            )
            self._watched.replace(
                baselines.filter(F.col("baseline_score") <= RISK_LABELS["medium"]),
                INITIAL_BATCH_ID,
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        at_risk = prepare_customer_changes(
            stream, ["has_churned", *_ALERT_COLUMNS], self.thresholds
        ).filter(IS_AT_RISK)
        return at_risk.select("customer_id", *CHANGE_ORDER, *_ALERT_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        first_changes = top_per_group(
            batch_df,
            ["customer_id"],
            [F.asc(column) for column in CHANGE_ORDER],
            1,
            "_rank",
        )
        # Materialize so Spark can broadcast a small batch instead of shuffling the watchlist.
        first_changes = materialize(first_changes.drop("_rank"), "first-risky-changes")
        self._alerts.merge(
            first_changes.join(self._watched.read(), "customer_id"), batch_id
        )

    def read(self) -> DataFrame:
        columns = (
            "customer_id",
            "change_id",
            "changed_at AS alerted_at",
            "baseline_score",
            *_ALERT_COLUMNS,
        )
        return self._alerts.read().selectExpr(*columns)
