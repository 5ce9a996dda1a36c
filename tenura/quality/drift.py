"""Drift detection across monthly extracts: column-level changes and shifts in the customer distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.sql import literal, select_list
from tenura.history.monthly import SNAPSHOT_MONTH, previous_month_value
from tenura.plans.customers import STAGED_COLUMNS
from tenura.plans.reports import SEGMENT_KEYS, segment_totals
from tenura.storage.scratch import materialize

COMPARED_COLUMNS = tuple(column for column in STAGED_COLUMNS if column != "customer_id")

# Lower bound on the share of a rare or missing value, which keeps the population stability index finite.
MIN_SHARE = 0.0001

_DIFFERENCES = {
    "changed": "before.{0} <> now.{0}",
    "became_null": "before.{0} IS NOT NULL AND now.{0} IS NULL",
    "became_filled": "before IS NOT NULL AND before.{0} IS NULL AND now.{0} IS NOT NULL",
}


def column_differences(
    monthly_df: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Count month-over-month value changes per column for customers present in both months.

    All comparisons run in one wide aggregation; only the monthly totals are unpivoted to one row per column.
    """
    current_df = monthly_df.select(
        SNAPSHOT_MONTH, "customer_id", F.struct(*columns).alias("now")
    )
    with_previous_df = current_df.withColumn(
        "before", previous_month_value(F.col("now"), "customer_id")
    )
    count_exprs = {"customers": "count(*)", "matched": "count(before)"}
    for column in columns:
        count_exprs |= {
            f"{column}_{kind}": f"count_if({expr.format(column)})"
            for kind, expr in _DIFFERENCES.items()
        }
    stack_args = ", ".join(
        ", ".join([literal(column), *(f"{column}_{kind}" for kind in _DIFFERENCES)])
        for column in columns
    )
    return (
        with_previous_df.groupBy(SNAPSHOT_MONTH)
        .agg(*map(F.expr, select_list(count_exprs)))
        .withColumn("customers_before", previous_month_value(F.col("customers")))
        .filter("customers_before IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(columns)}, {stack_args}) AS (column_name, {', '.join(_DIFFERENCES)})",
        )
        .selectExpr(
            SNAPSHOT_MONTH,
            "column_name",
            f"matched - {' - '.join(_DIFFERENCES)} AS unchanged",
            *_DIFFERENCES,
            "customers - matched AS added_customers",
            "customers_before - matched AS removed_customers",
        )
    )


def population_stability_index(monthly_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each later month against the first, per report dimension."""
    counts_df = segment_totals(monthly_df, by=[SNAPSHOT_MONTH], quantities={})
    share = F.col("customers") / F.sum("customers").over(
        Window.partitionBy(SNAPSHOT_MONTH, "segment_dimension")
    )
    shares_df = materialize(
        counts_df.select(SNAPSHOT_MONTH, *SEGMENT_KEYS, share.alias("share")),
        "segment-shares",
    )

    months = shares_df.agg(F.sort_array(F.collect_set(SNAPSHOT_MONTH))).first()[0]
    is_after_baseline = F.col(SNAPSHOT_MONTH).isin(months[1:])
    current_df = shares_df.filter(is_after_baseline).withColumnRenamed("share", "now")
    baseline_df = shares_df.filter(~is_after_baseline).select(
        F.explode(F.lit(months[1:]).cast("array<date>")).alias(SNAPSHOT_MONTH),
        *SEGMENT_KEYS,
        F.col("share").alias("first"),
    )
    grouped = current_df.unionByName(baseline_df, allowMissingColumns=True).groupBy(
        SNAPSHOT_MONTH, *SEGMENT_KEYS
    )
    current_share, baseline_share = (
        F.greatest(column, F.lit(MIN_SHARE)) for column in ("now", "first")
    )
    return (
        grouped.agg(F.max("now").alias("now"), F.max("first").alias("first"))
        .groupBy(SNAPSHOT_MONTH, "segment_dimension")
        .agg(
            F.sum(
                (current_share - baseline_share) * F.log(current_share / baseline_share)
            ).alias("stability_index"),
            F.count_if(F.col("first").isNull()).alias("new_values"),
            F.count_if(F.col("now").isNull()).alias("lost_values"),
        )
    )
