"""Build a fact table of churn and win-back times from the change stream, corrected for late-arriving changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.functions.sql import select_list
from tenura.history.changes import (
    CHANGE_ORDER,
    IS_DELETE,
    customer_timeline,
    get_initially_churned_ids,
)
from tenura.history.live_dimension import INITIAL_BATCH_ID
from tenura.operators.ranking import latest_per_key
from tenura.operators.timelines import MIN_CHUNK_ROWS, collapse_runs
from tenura.plans.customers import CHURN_FACT_COLUMNS, churned, derive_customers
from tenura.storage.scratch import materialize
from tenura.storage.tables import SnapshotTable, UpsertTable
from tenura.streaming.job import (
    ChangeLog,
    StreamJob,
    earliest_change_time,
    get_affected_rows,
    with_first_new_time,
)


class ChurnEvents(StreamJob):
    """Tracks each customer's active and churned intervals. Each churned interval is a churn event.

    Each batch recomputes its customers' intervals from the change log, starting at each customer's earliest
    new change. This can insert, update or delete events.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
        chunk_rows: int = MIN_CHUNK_ROWS,
    ):
        super().__init__(spark, path, thresholds)
        self.chunk_rows = chunk_rows
        self._gone_at_start = SnapshotTable(spark, f"{path}/gone_at_start")
        self._log = ChangeLog(spark, f"{path}/changes")
        self._spells = UpsertTable(spark, f"{path}/spells", ["change_id"])

    def start_from(self, dimension: DataFrame) -> None:
        """Record customers who churned before the feed began, so their updates do not count as new churn events."""
        if not self._gone_at_start.exists():
            self._gone_at_start.replace(
                get_initially_churned_ids(dimension), INITIAL_BATCH_ID
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        upserts = stream.filter(f"customerid IS NOT NULL AND NOT {IS_DELETE}")
        states = derive_customers(upserts, self.thresholds, keep=CHANGE_ORDER)
        columns = ("customer_id", *CHANGE_ORDER, "has_churned")
        # Most changes leave the customer active, so skip cleaning and storing the fact columns for those rows.
        active_df = states.filter("NOT has_churned").selectExpr(*columns)
        churned_df = churned(states).selectExpr(
            *columns, f"struct({', '.join(select_list(CHURN_FACT_COLUMNS))}) AS fact"
        )
        return active_df.unionByName(churned_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_changes = self._log.add(batch_df, batch_id)
        # These rows have no timestamp, so they sort before all changes.
        prior_state = self._gone_at_start.read().join(
            new_changes.select("customer_id").distinct(), "customer_id"
        )
        affected_changes, invalidated = new_changes, None
        if self._spells.exists(before=batch_id):
            may_be_affected = F.col("ended_at").isNull() | (
                F.col("ended_at") >= earliest_change_time(new_changes)
            )
            intervals = with_first_new_time(
                new_changes, self._spells.read(before=batch_id).filter(may_be_affected)
            )
            intervals = materialize(intervals, "reopened-spells")
            invalidated = intervals.filter("changed_at >= first_new")
            prior_intervals = intervals.filter("changed_at < first_new").select(
                new_changes.columns
            )
            prior_history = prior_intervals.unionByName(
                prior_state, allowMissingColumns=True
            )
            prior_state = latest_per_key(prior_history, ["customer_id"], CHANGE_ORDER)
            affected_changes = get_affected_rows(
                new_changes, self._log.read(), "changed_at"
            )
        history = affected_changes.unionByName(prior_state, allowMissingColumns=True)
        runs = collapse_runs(
            history,
            customer_timeline(affected_changes, self.chunk_rows),
            ["has_churned"],
        )
        intervals = runs.filter("change_id IS NOT NULL").selectExpr(
            *new_changes.columns, "next_run.changed_at AS ended_at"
        )
        self._spells.merge(intervals, batch_id, withdrawn=invalidated)

    def read(self) -> DataFrame:
        events = churned(self._spells.read())
        return events.selectExpr(
            "change_id", "changed_at AS churned_at", "ended_at AS won_back_at", "fact.*"
        )
