"""Streaming jobs that maintain each customer's latest state and the overall revenue summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.history.live_dimension import INITIAL_BATCH_ID, LiveDimension
from tenura.plans import reports
from tenura.plans.customers import STAGED_COLUMNS
from tenura.storage.tables import AppendTable, SnapshotTable
from tenura.streaming.job import StreamJob

_STATE_COLUMNS = (
    *(column for column in STAGED_COLUMNS if column != "customer_id"),
    "churn_risk_score",
    "churn_risk_label",
)
_REVENUE_COLUMNS = (
    "has_churned",
    "monthly_charges",
    "total_charges_imputed",
    "tenure_months",
    "churn_risk_label",
)


class CustomerStates(StreamJob):
    """Maintains the latest cleaned and scored row per customer ID. Deleted customers have null attributes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, path, thresholds)
        self.without_id = AppendTable(spark, f"{path}/without_id")
        self._states = LiveDimension(
            spark,
            f"{path}/customers",
            _STATE_COLUMNS,
            thresholds,
            without_id=self.without_id,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._states.apply(batch_df, batch_id)

    def read(self) -> DataFrame:
        last_change_columns = (
            "change_id AS last_change_id",
            "changed_at AS last_changed_at",
        )
        return self._states.table.read().selectExpr(
            "customer_id", *_STATE_COLUMNS, "is_deleted", *last_change_columns
        )


class LiveRevenueSummary(StreamJob):
    """Refreshes the revenue summary after each batch by applying the batch's deltas to the running totals."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, path, thresholds)
        self._customers = LiveDimension(
            spark, f"{path}/customers", _REVENUE_COLUMNS, thresholds
        )
        self._totals = SnapshotTable(spark, f"{path}/totals")
        self._summary = SnapshotTable(spark, f"{path}/summary")

    def start_from(self, dimension: DataFrame) -> None:
        """Initialize state from the customer snapshot preceding the feed. No-op if already initialized."""
        self._customers.start_from(dimension)
        if not self._summary.exists():
            self._store(
                reports.revenue_totals(self._customers.customers()), INITIAL_BATCH_ID
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._customers.apply(batch_df, batch_id)
        deltas = reports.revenue_totals(
            self._customers.movements(batch_id), by=["sign"]
        )
        previous_totals = self._totals.read(before=batch_id).withColumn(
            "sign", F.lit(1)
        )
        self._store(
            reports.sum_totals(previous_totals.unionByName(deltas), [], sign="sign"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._summary.read()

    def _store(self, totals: DataFrame, batch_id: int) -> None:
        self._summary.replace(
            reports.revenue_summary_from_totals(self._totals.replace(totals, batch_id)),
            batch_id,
        )
