"""Running totals and ranks over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.operators.joins import null_safe_join


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    band: Column,
    weight: Column,
) -> DataFrame:
    """Add `weight_before`, the exclusive running total of `weight` per group, and `group_weight`, the group total.

    `band` splits each group into ranges and must be non-decreasing in `order`. Bands are summed in parallel;
    only the per-band subtotals are accumulated sequentially.
    """
    banded_df = df.withColumns({"_band": band, "_weight": weight})
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        banded_df.groupBy(*keys, "_band")
        .agg(F.sum("_weight").alias("_subtotal"))
        .select(
            *keys,
            "_band",
            (
                F.sum("_subtotal").over(group_window.orderBy("_band"))
                - F.col("_subtotal")
            ).alias("_offset"),
            F.sum("_subtotal").over(group_window).alias("group_weight"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_band_df = banded_df.withColumn(
        "_before", F.sum("_weight").over(running_window) - F.col("_weight")
    )
    return (
        null_safe_join(within_band_df, offsets_df, [*keys, "_band"])
        .withColumn("weight_before", F.col("_offset") + F.col("_before"))
        .drop("_band", "_weight", "_before", "_offset")
    )
