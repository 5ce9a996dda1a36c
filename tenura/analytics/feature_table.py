"""Point-in-time churn features as of each month start, for training without data leakage.

A change is visible at a cutoff once it has both taken effect and been captured. Because changes can arrive late, a
change's predecessor depends on the cutoff. Each cutoff therefore gets its own short history per customer: the visible
changes in the lookback window, plus the latest visible change before it. Cutoffs are identified by `month_number`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.dates import SECONDS_PER_DAY, shift_timestamp, utc_month_number
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.history.changes import (
    CHANGE_ORDER,
    prepare_customer_changes,
    customer_timeline,
)
from tenura.operators.ranking import latest_per_key
from tenura.operators.timelines import MIN_CHUNK_ROWS, Timeline
from tenura.storage.scratch import materialize

STATE_COLUMNS = (
    "contract_type",
    "tenure_months",
    "monthly_charges",
    "churn_risk_score",
)
# Change types counted in the lookback window, as predicates on the new state and the previous visible state.
CHANGE_CONDITIONS = {
    "price_rises": "state.monthly_charges > previous.monthly_charges",
    "service_drops": "state.total_services_subscribed < previous.total_services_subscribed",
}
_KEYS = ("customer_id", "cut_off")


def build_monthly_features(
    changes: DataFrame,
    lookback: timedelta = timedelta(days=90),
    horizon: timedelta = timedelta(days=30),
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    chunk_rows: int = MIN_CHUNK_ROWS,
) -> DataFrame:
    """Build one feature row per UTC month start in the feed and customer known to be active at that time.

    Each row has the latest visible state and counts of the visible changes within `lookback`. Only the `churned_next`
    label uses future data: whether the customer churned within `horizon`, or null if the feed ends before then.
    """
    feed_end = F.timestamp_micros(
        F.lit(changes.agg(F.unix_micros(F.max("changed_at"))).first()[0]).cast("bigint")
    )
    attributes = [*STATE_COLUMNS, "total_services_subscribed", "has_churned"]
    states = materialize(
        prepare_customer_changes(
            changes, attributes, thresholds, ["captured_at"]
        ).distinct(),
        "changes",
    )
    histories = _assign_changes_to_cutoffs(
        states, lookback, last_cut_off=utc_month_number(feed_end)
    )
    active = _aggregate_histories(
        histories, customer_timeline(states, chunk_rows), attributes
    ).filter("NOT last.has_churned")

    label_cutoffs = _explode_cutoffs(
        utc_month_number(shift_timestamp("changed_at", -horizon)) + 1,
        utc_month_number("changed_at"),
    )
    churn_labels = (
        states.filter("has_churned")
        .select("customer_id", label_cutoffs, F.lit(True).alias("left"))
        .distinct()
    )
    as_of = F.make_date(
        F.floor(F.col("cut_off") / 12), F.col("cut_off") % 12 + 1, F.lit(1)
    )
    is_observed = (
        shift_timestamp(
            F.timestamp_seconds(F.unix_date(as_of).cast("bigint") * SECONDS_PER_DAY),
            horizon,
        )
        <= feed_end
    )
    return active.join(churn_labels, list(_KEYS), "left").select(
        as_of.alias("as_of_date"),
        "customer_id",
        *(f"last.{column}" for column in STATE_COLUMNS),
        "recent_changes",
        *CHANGE_CONDITIONS,
        F.when(is_observed, F.col("left").isNotNull()).alias("churned_next"),
    )


def _explode_cutoffs(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last))).alias("cut_off")


def _assign_changes_to_cutoffs(
    states: DataFrame, lookback: timedelta, last_cut_off: Column
) -> DataFrame:
    """Assign each change to the cutoffs where it is in the lookback window (`is_recent`) or the latest before it."""
    visible_from = utc_month_number(F.greatest("changed_at", "captured_at")) + 1
    recent_until = utc_month_number(shift_timestamp("changed_at", lookback))
    recent = states.select(
        "*", _explode_cutoffs(visible_from, F.least(recent_until, last_cut_off))
    )

    candidates = states.withColumn(
        "old_from", F.greatest(visible_from, recent_until + 1)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("old_from")
    sort_key = F.struct(*CHANGE_ORDER)
    baseline = (
        latest_per_key(
            candidates.filter(F.col("old_from") <= last_cut_off),
            ["customer_id", "old_from"],
            CHANGE_ORDER,
        )
        .withColumn("takes_over", sort_key == F.max(sort_key).over(customer_window))
        .filter("takes_over")
        .withColumn(
            "until",
            F.coalesce(F.lead("old_from").over(customer_window) - 1, last_cut_off),
        )
        .select(*states.columns, _explode_cutoffs(F.col("old_from"), F.col("until")))
    )
    return recent.withColumn("is_recent", F.lit(True)).unionByName(
        baseline.withColumn("is_recent", F.lit(False))
    )


def _aggregate_histories(
    histories: DataFrame, timeline: Timeline, attributes: list[str]
) -> DataFrame:
    """Return the `last` state and change counts per customer and cutoff. Hot keys are aggregated in chunks.

    The change from before the lookback window sorts first and has no predecessor, so every detected transition
    belongs to a recent change.
    """
    chunk_window = timeline.window("cut_off", "chunk")
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    conditions = {"recent_changes": "is_recent", **CHANGE_CONDITIONS}
    counts = {
        name: F.count_if(F.expr(condition)).over(full_chunk_window)
        for name, condition in conditions.items()
    }
    chunks = (
        histories.withColumns(
            {
                "chunk": F.when(timeline.is_hot(), timeline.chunk()),
                "state": F.struct(*attributes),
            }
        )
        .withColumn("previous", F.lag("state").over(chunk_window))
        .withColumns({**counts, "last": F.last("state").over(full_chunk_window)})
        .filter("previous IS NULL")
    )

    # Only the first row of each chunk remains. Compare it with the previous chunk's last state to count transitions
    # across chunk boundaries.
    history_window = Window.partitionBy(*_KEYS).orderBy("chunk")
    totals = {"recent_changes": F.sum("recent_changes").over(history_window)}
    for name, condition in CHANGE_CONDITIONS.items():
        totals[name] = F.sum(
            F.col(name) + F.when(F.expr(condition), 1).otherwise(0)
        ).over(history_window)
    return (
        chunks.withColumn("previous", F.lag("last").over(history_window))
        .withColumns(
            {**totals, "is_final": F.lead("chunk").over(history_window).isNull()}
        )
        .filter("is_final")
        .select(*_KEYS, "last", *totals)
    )
