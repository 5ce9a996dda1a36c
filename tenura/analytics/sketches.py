"""Approximate aggregations using small, mergeable sketches, where exact results would need a full shuffle."""

from collections.abc import Iterator, Sequence
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.dates import utc_date
from tenura.history.monthly import SNAPSHOT_MONTH
from tenura.operators.relations import drop_null_rows

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8 percent.
SKETCH_BITS = 14


def charge_quantiles(
    monthly: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of active customers' monthly charges by month and contract type."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        monthly.filter("NOT has_churned AND monthly_charges IS NOT NULL")
        .groupBy(SNAPSHOT_MONTH, "contract_type")
        .agg(
            F.count("*").alias("customers"),
            F.lit(list(percentiles)).alias("percent_point"),
            F.percentile_approx(
                "monthly_charges", probabilities, QUANTILE_ACCURACY
            ).alias("charge"),
        )
        .select(
            SNAPSHOT_MONTH,
            "contract_type",
            "customers",
            F.inline(F.arrays_zip("percent_point", "charge")),
        )
        .select(SNAPSHOT_MONTH, "contract_type", "percent_point", "customers", "charge")
    )


def daily_customer_sketches(changes: DataFrame) -> DataFrame:
    """Aggregate the change feed by day into a record count and a mergeable HyperLogLog sketch of customer IDs."""
    # Hash the IDs first, as the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customerid"), SKETCH_BITS)
    by_day = drop_null_rows(changes, "customerid").groupBy(
        utc_date("changed_at").alias("change_date")
    )
    return by_day.agg(F.count("*").alias("deliveries"), sketch.alias("sketch"))


def changed_customers_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct customer counts.

    Unpartitioned windows are safe here: there is only one small sketch per day.
    """
    date_window = Window.orderBy(F.unix_date("change_date"))
    merged_sketch = F.hll_union_agg("sketch")
    return sketches.select(
        "change_date",
        "deliveries",
        F.hll_sketch_estimate("sketch").alias("customers_day"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-29, 0))
        ).alias("customers_30_days"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias(
            "customers_to_date"
        ),
    )


def count_changed_customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct customer count between `start_date` and `end_date`, inclusive."""
    in_range = sketches.filter(F.col("change_date").between(start_date, end_date))
    return in_range.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0]


def heavy_hitters(changes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every account with at least `min_share` of the feed's rows, and none below `min_share / 2`.

    Each Arrow batch emits only the IDs that make up at least `min_share / 2` of its rows. This keeps an ID's
    undercount below that share of all rows, regardless of row order, and avoids shuffling infrequent IDs.
    """
    tolerance = min_share / 2

    def count_frequent_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(batch.column(0))
            frequent = counts.filter(
                pc.greater_equal(counts.field("counts"), tolerance * batch.num_rows)
            )
            yield pa.RecordBatch.from_arrays(
                frequent.flatten(), names=["customer_id", "reported"]
            )

    ids = drop_null_rows(changes, "customerid").select("customerid")
    return (
        ids.mapInArrow(count_frequent_ids, "customer_id string, reported bigint")
        .groupBy("customer_id")
        .agg(F.sum("reported").alias("estimated_rows"))
        .withColumn("total_rows", ids.agg(F.count("*")).scalar())
        .filter(F.col("estimated_rows") >= F.col("total_rows") * tolerance)
    )
