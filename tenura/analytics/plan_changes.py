"""Event sequence analysis on the change feed: churn after plan changes and win-backs after churn."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.dates import shift_timestamp, time_bucket
from tenura.functions.numeric import sum_money, percentage
from tenura.history.changes import (
    prepare_customer_changes,
    customer_timeline,
    get_initially_churned_ids,
)
from tenura.history.plan_periods import build_plan_runs
from tenura.operators.timelines import MIN_CHUNK_ROWS, collapse_runs

# Plan change types, as predicates on the current plan and the next one.
PLAN_CHANGE_CONDITIONS = {
    "price_rise": "next_run.monthly_charges > monthly_charges",
    "price_cut": "next_run.monthly_charges < monthly_charges",
    "service_added": "next_run.total_services_subscribed > total_services_subscribed",
    "service_dropped": "next_run.total_services_subscribed < total_services_subscribed",
    "contract_changed": "NOT next_run.contract_type <=> contract_type",
    "payment_changed": "NOT next_run.payment_method <=> payment_method",
}


def _follow_up_cutoff(changes: DataFrame, follow_up: timedelta) -> Column:
    """Return the latest timestamp for which the feed covers a full follow-up period."""
    return changes.agg(shift_timestamp(F.max("changed_at"), -follow_up)).scalar()


def _aggregate_changes_by_bucket(events: DataFrame, follow_up: timedelta) -> DataFrame:
    """Compute each change type's `_count` and whether churn `_followed` in time, per customer and time bucket.

    Buckets are one follow-up period long, so churn followed if the bucket's first plan change precedes its last churn
    event, or its last plan change is within `follow_up` of the next bucket's first churn event. This avoids joining
    plan changes to churn events.
    """
    agg_exprs = [
        "min(event.changed_at) FILTER (WHERE has_churned) AS first_departure",
        "max(event) FILTER (WHERE has_churned) AS last_departure",
    ]
    next_churn_at = F.lead("first_departure").over(
        Window.partitionBy("customer_id").orderBy("slot")
    )
    churn_flags = {}
    for kind, condition in PLAN_CHANGE_CONDITIONS.items():
        filter_clause = f"FILTER (WHERE NOT has_churned AND {condition})"
        agg_exprs += [
            f"{agg_fn}(event) {filter_clause} AS {kind}_{agg_fn}"
            for agg_fn in ("count", "min", "max")
        ]
        in_same_bucket = F.col(f"{kind}_min") < F.col("last_departure")
        in_next_bucket = next_churn_at <= shift_timestamp(
            f"{kind}_max.changed_at", follow_up
        )
        churn_flags[f"{kind}_followed"] = in_same_bucket | in_next_bucket
    buckets = events.groupBy(
        "customer_id", time_bucket("event.changed_at", follow_up).alias("slot")
    )
    return buckets.agg(*map(F.expr, agg_exprs)).withColumns(churn_flags)


def churn_after_plan_changes(
    changes: DataFrame,
    follow_up: timedelta = timedelta(days=60),
    chunk_rows: int = MIN_CHUNK_ROWS,
) -> DataFrame:
    """Count the active customers who had each type of plan change, and those who then churned within `follow_up`.

    Changes too close to the end of the feed for a full follow-up period are excluded.
    """
    # A churned run starts with a churn event. An active run ends with a plan change if the next run is also active.
    churn_event = F.struct("changed_at", "change_id")
    change_event = F.struct("next_run.changed_at", "next_run.change_id")
    is_plan_change = ~F.col("next_run.has_churned") & (
        F.col("next_run.changed_at") <= _follow_up_cutoff(changes, follow_up)
    )
    events = (
        build_plan_runs(changes, chunk_rows)
        .withColumn(
            "event",
            F.when(F.col("has_churned"), churn_event).when(
                is_plan_change, change_event
            ),
        )
        .filter("NOT is_deleted AND event IS NOT NULL")
    )
    change_stats = (
        F.struct(
            F.lit(kind).alias("change_kind"),
            F.sum(f"{kind}_count").alias("edits"),
            F.bool_or(f"{kind}_followed").alias("left"),
        )
        for kind in PLAN_CHANGE_CONDITIONS
    )
    per_customer = (
        _aggregate_changes_by_bucket(events, follow_up)
        .groupBy("customer_id")
        .agg(F.array(*change_stats).alias("kinds"))
    )
    return (
        per_customer.select(F.inline("kinds"))
        .filter("edits > 0")
        .groupBy("change_kind")
        .agg(
            F.sum("edits").alias("edits"),
            F.count("*").alias("customers"),
            F.count_if("left").alias("churned_customers"),
        )
        .withColumn("churn_rate", F.col("churned_customers") / F.col("customers"))
    )


def win_back_rates(
    customers: DataFrame,
    changes: DataFrame,
    follow_up: timedelta = timedelta(days=60),
    chunk_rows: int = MIN_CHUNK_ROWS,
) -> DataFrame:
    """Count the feed's churn events and the win-backs within `follow_up`, per contract type.

    `customers` is the dimension as of the start of the feed. An update to an account that had already churned by then
    is not a churn event, and a delete is neither a churn event nor a win-back. Churn events too recent for a full
    follow-up period are excluded.
    """
    is_won_back = F.col("next_run.changed_at") <= shift_timestamp(
        "changed_at", follow_up
    )
    states = prepare_customer_changes(
        changes, ["has_churned", "contract_type", "monthly_charges"]
    ).filter("NOT is_deleted")
    history = states.unionByName(
        get_initially_churned_ids(customers), allowMissingColumns=True
    )
    return (
        collapse_runs(history, customer_timeline(states, chunk_rows), ["has_churned"])
        .filter(
            F.col("has_churned")
            & (F.col("changed_at") <= _follow_up_cutoff(changes, follow_up))
        )
        .groupBy("contract_type")
        .agg(
            F.count("*").alias("churned_spells"),
            F.count_if(is_won_back).alias("won_back"),
            sum_money("monthly_charges").alias("mrr_lost"),
            sum_money("monthly_charges", is_won_back).alias("mrr_won_back"),
        )
        .withColumn("win_back_pct", percentage("won_back", "churned_spells"))
    )
